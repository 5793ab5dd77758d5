"""Connected components of a graph given as a table of links, by star contraction.

Every pass hangs each node's larger neighbours on its smallest one, then each
node's smaller neighbours on the smallest of them, until every component is a
star around its smallest node. Passes are joins and pre-aggregated minima, so a
node with a huge number of links is split like any skewed join key; the links
are written to the shared folder after each pass, so a lost executor costs no
earlier pass. The number of passes grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import materialize


def _stars(links: DataFrame) -> DataFrame:
    """One pass over links (node, other)."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("low")) \
        .select("node", F.least("node", "low").alias("low"))
    large = both.filter("other > node").join(least, "node") \
        .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
    least = large.groupBy("node").agg(F.min("other").alias("low"))
    small = large.join(least, "node").filter("other > low") \
        .select(F.col("other").alias("node"), F.col("low").alias("other"))
    return small.union(least.select("node", F.col("low").alias("other"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Gives each linked node its component: the smallest node that it can reach.

    ``links`` has two columns of one orderable type. Links to itself and links
    with a NULL end are ignored, repeated links count once. The result has
    (node, component) for every node with a link to another node but the
    component's own smallest node, which is its own component.
    """
    a, b = links.columns
    now = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                      .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    seen = None
    while True:
        # A pass that changes no link has reached the stars.
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return now.select("node", F.col("other").alias("component"))
        seen = state
        now = materialize(_stars(now), "links")
