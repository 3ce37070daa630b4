"""Entity resolution for people with multiple customer ids.

Two customers are probable duplicates if their current records have the same date of birth and
names within edit distance 1, ignoring case and non-letter characters. Exact matches share a
*match key* (identified by the ``spelling`` column), and only distinct match keys are compared.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import letters_only
from starmart.operators.components import connected_components
from starmart.operators.fuzzy import find_one_edit_pairs
from starmart.operators.joins import skew_join, lookup
from starmart.plans import entities
from starmart.scratch import materialize
from starmart.sources.raw import RawSources

MATCH_KEY_COLUMNS = ["dob", "match_name"]
# Customers sharing a match key are paired in tiles of about this size to spread hot keys across tasks.
TILE_SIZE = 1000


def build_match_keys(records: DataFrame) -> DataFrame:
    """Return the ``dob`` and normalized ``match_name`` from each customer's current record."""
    match_name = F.nullif(letters_only("name"), F.lit("")).alias("match_name")
    customers = entities.get_current_records(records).select(
        "customer_id", "dob", match_name
    )
    return materialize(customers, "people")


def group_by_match_key(customers: DataFrame) -> DataFrame:
    """Count ``members`` per match key, using the smallest customer id as the group id."""
    match_groups = (
        customers.dropna(subset=MATCH_KEY_COLUMNS)
        .groupBy(*MATCH_KEY_COLUMNS)
        .agg(F.min("customer_id").alias("spelling"), F.count("*").alias("members"))
    )
    return materialize(match_groups, "spellings")


def find_duplicate_pairs(records: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Find all probable duplicate customer pairs without generating non-matching customer pairs."""
    customers = build_match_keys(records)
    match_groups = group_by_match_key(customers)
    fuzzy_matches = find_one_edit_pairs(
        match_groups, "spelling", *MATCH_KEY_COLUMNS
    ).withColumn("edits", F.lit(1))
    exact_matches = match_groups.where(F.col("members") > 1).select(
        "spelling", "spelling", F.lit(0)
    )

    tiled_groups = match_groups.withColumn(
        "tiles", F.ceil(F.col("members") / tile_size)
    )
    members = skew_join(customers, tiled_groups, MATCH_KEY_COLUMNS).select(
        "spelling",
        F.pmod(F.xxhash64("customer_id"), F.col("tiles")),
        "customer_id",
        "dob",
    )
    tiles = tiled_groups.select(
        "spelling", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    # Set the partition count explicitly, or AQE would coalesce these small partitions before the fan-out.
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_a, id_b = F.col("id_a"), F.col("id_b")
    return (
        fuzzy_matches.union(exact_matches)
        .join(tiles.toDF("b", "tile_b"), "b")
        .join(tiles.toDF("a", "tile_a"), "a")
        .repartition(num_partitions, "a", "tile_a")
        .join(members.toDF("a", "tile_a", "id_a", "dob"), ["a", "tile_a"])
        .repartition(num_partitions, "b", "tile_b")
        .join(members.drop("dob").toDF("b", "tile_b", "id_b"), ["b", "tile_b"])
        .where((F.col("edits") == 1) | (id_a < id_b))
        .select(
            F.least(id_a, id_b).alias("customer_a"),
            F.greatest(id_a, id_b).alias("customer_b"),
            "dob",
            "edits",
        )
    )


def resolve_identities(records: DataFrame) -> DataFrame:
    """Assign each customer an identity from the connected components of probable duplicates.

    Graph nodes are match keys, so exact matches collapse into one node and need no pairwise edges.
    """
    customers = build_match_keys(records)
    match_groups = group_by_match_key(customers)
    components = connected_components(
        find_one_edit_pairs(match_groups, "spelling", *MATCH_KEY_COLUMNS)
    )
    labelled = match_groups.join(
        components.toDF("spelling", "component"), "spelling", "left"
    )
    labelled = labelled.withColumn("identity_id", F.coalesce("component", "spelling"))
    identity_sizes = labelled.groupBy("identity_id").agg(
        F.sum("members").alias("identity_size")
    )
    resolved = lookup(labelled, identity_sizes, "identity_id", "identity_size")
    return skew_join(customers, resolved, MATCH_KEY_COLUMNS, "left").select(
        "customer_id",
        F.coalesce("identity_id", "customer_id").alias("identity_id"),
        F.coalesce("identity_size", F.lit(1)).alias("identity_size"),
    )


def duplicate_customer_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find pairs of customer ids that probably belong to one person."""
    return find_duplicate_pairs(RawSources.from_parquet(spark, source_dir).customers)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster probable duplicates transitively, keying each identity by its smallest customer id."""
    return resolve_identities(RawSources.from_parquet(spark, source_dir).customers)
