"""Find cliques of similar sets from their distance to a centroid, without pairwise comparisons.

If two sets are missing ``m1`` and ``m2`` of a centroid's ``c`` elements and have ``e1`` and ``e2`` extra
elements, their intersection is at least ``c - m1 - m2`` and their union is at most ``c + e1 + e2``.
Their Jaccard index is therefore at least ``t`` if each satisfies ``m + t * e <= (1 - t) * c / 2``.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermopeak.llm.skew import salted_join


def find_cliques(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``rows`` of each ``component`` that are close enough to its centroid to form a clique.

    The centroid consists of the ``columns`` present in more than half of the component's ``n_rows``
    rows, so its size is less than twice the average row size.
    """
    centroids = (
        rows.select("component", "n_rows", F.explode("columns").alias("column"))
        .groupBy("component", "n_rows", "column")
        .count()
        .filter("2 * count > n_rows")
        .groupBy("component")
        .agg(
            F.collect_list("column").alias("centre"), F.count("*").alias("centre_size")
        )
    )
    numer, denom = threshold.as_integer_ratio()
    overlap = F.size(F.array_intersect("columns", "centre")).cast("long")
    is_close = (numer + denom) * (
        2 * overlap - F.col("centre_size")
    ) >= 2 * numer * F.col("size")
    members = salted_join(rows, centroids, "component", "row").filter(is_close)
    return members.select("row", "component", "copies")


def build_clique_edges(cliques: DataFrame) -> DataFrame:
    """Return each ``row``, its clique's lowest row id as ``neighbour``, and its in-clique ``links`` count."""
    totals = cliques.groupBy("component").agg(
        F.min("row").alias("neighbour"), F.sum("copies").alias("documents")
    )
    link_count = (F.col("documents") - F.col("copies")).alias("links")
    members = salted_join(cliques, totals, "component", "row")
    return members.select("row", "neighbour", link_count).filter("links > 0")
