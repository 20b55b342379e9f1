"""Record linkage: connected components of applications and of inventors, linked by shared values.

Nodes that share a value are linked to a single hub rather than pairwise, so the edge count is linear in the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.values import has_valid_application_number
from docketry.operators.components import MAX_EDGES_PER_TASK, group_nodes
from docketry.operators.joins import Lookup


def linked_duplicate_groups(
    records: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Group application numbers that are transitively linked by a shared publication or patent number."""
    valid_records = records.filter(has_valid_application_number())
    identifiers = valid_records.selectExpr(
        "application_number",
        "posexplode(array(publication_number, patent_number)) AS (kind, value)",
    ).filter("value != ''")
    hubs = (
        identifiers.groupBy("kind", "value")
        .agg(
            F.min("application_number").alias("hub"),
            F.max("application_number").alias("greatest"),
        )
        .filter("hub < greatest")
        .drop("greatest")
    )
    edges = (
        Lookup(hubs, ["kind", "value"])
        .join(identifiers, "inner")
        .select("application_number", "hub")
    )
    groups = group_nodes(valid_records.select("application_number"), edges, task_edges)
    return groups.toDF("application_number", "group_id", "group_size")


def inventor_groups(
    records: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Group inventors, keyed by last and first name, who are transitively linked as co-inventors."""
    # Hex-encoded names joined by a space form an unambiguous key that sorts by last name, then first name.
    inventor_keys = """transform(
        filter(inventor_list, one -> one.inventor_name_last != '' AND one.inventor_name_first != ''),
        one -> concat(hex(one.inventor_name_last), ' ', hex(one.inventor_name_first)))"""
    edges = records.selectExpr(f"{inventor_keys} AS team").selectExpr(
        "explode(team) AS inventor", "get(team, 0) AS hub"
    )

    def decode_name(key: str, part: int) -> str:
        return f"string(unhex(split_part({key}, ' ', {part})))"

    return group_nodes(
        edges.select("inventor"), edges.filter("inventor != hub"), task_edges
    ).selectExpr(
        f"{decode_name('node', 1)} AS inventor_name_last",
        f"{decode_name('node', 2)} AS inventor_name_first",
        f"{decode_name('smallest', 1)} AS group_name_last",
        f"{decode_name('smallest', 2)} AS group_name_first",
        "size AS group_size",
    )
