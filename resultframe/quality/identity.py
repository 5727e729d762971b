"""Student identity resolution: conflicting details, fuzzy name matching and linking of a student's tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    levenshtein,
    lit,
    max_by,
    nullif,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from resultframe.functions.records import has_ticket, ticket_column
from resultframe.functions.text import normalise_text
from resultframe.functions.tickets import extract_college_code
from resultframe.operators.components import connected_components
from resultframe.operators.joins import salted_join
from resultframe.operators.near_texts import MAX_EDITS, generate_candidate_pairs
from resultframe.operators.picking import first_per_key
from resultframe.session import task_count
from resultframe.storage.scratch import checkpointed

IDENTITY_FIELDS = ["name", "father", "gender", "course"]
TICKETS_PER_BUCKET = 256


def find_identity_conflicts(records: DataFrame) -> DataFrame:
    """Per ticket, the personal details that are spelt in several ways beyond case and spacing."""
    details_df = records.filter(has_ticket()).select(
        "student.*", struct("fetched_at", "seq").alias("seen")
    )
    distinct_df = details_df.groupBy("hallticket", *IDENTITY_FIELDS).agg(
        F.max("seen").alias("seen")
    )
    values_df = distinct_df.unpivot(
        ["hallticket", "seen"], IDENTITY_FIELDS, "field", "value"
    )
    values_df = values_df.withColumn("value", normalise_text("value")).filter(
        col("value").isNotNull()
    )
    variants_df = values_df.groupBy("hallticket", "field").agg(
        sort_array(collect_set("value")).alias("spellings"),
        max_by("value", "seen").alias("latest_value"),
    )
    return variants_df.filter(size("spellings") > 1)


def find_similar_names(records: DataFrame) -> DataFrame:
    """Return ticket pairs in the same college whose name and father's name differ by at most two edits in total.

    Candidates are generated once per distinct name variant. Tickets are bucketed into arrays and exploded only
    for confirmed matches, so the cost scales with the output size.
    """
    names_df = (
        _get_name_variants(records)
        .withColumn("college", extract_college_code("hallticket"))
        .dropna()
    )
    students_df = first_per_key(
        names_df, ["hallticket"], ["first_seq"], ["college", "name", "father"]
    )
    buckets_df = checkpointed(_bucket_tickets_by_name(students_df))

    variants_df = buckets_df.filter(col("bundle") == 0)
    candidates_df = generate_candidate_pairs(
        variants_df.selectExpr("id", "college AS group", "concat(name, father) AS text")
    )
    exact_matches_df = variants_df.filter(col("n_tickets") > 1).selectExpr(
        "id AS id_a", "id AS id_b"
    )

    def suffix_bucket_columns(suffix: str) -> DataFrame:
        return buckets_df.toDF(*(f"{name}_{suffix}" for name in buckets_df.columns))

    matched_df = (
        candidates_df.unionByName(exact_matches_df)
        .join(suffix_bucket_columns("a"), "id_a")
        .join(suffix_bucket_columns("b"), "id_b")
        .withColumn(
            "distance",
            _bounded_edit_distance("name") + _bounded_edit_distance("father"),
        )
        .filter(col("distance") <= MAX_EDITS)
        .repartition(
            task_count(records.sparkSession), "id_a", "id_b", "bundle_a", "bundle_b"
        )
    )
    pairs_df = matched_df.withColumn("a", explode("tickets_a")).withColumn(
        "b", explode("tickets_b")
    )
    return pairs_df.filter("id_a != id_b OR a < b").selectExpr(
        "least(a, b) AS ticket_a",
        "greatest(a, b) AS ticket_b",
        "college_a AS college",
        "distance",
    )


def resolve_identities(records: DataFrame) -> DataFrame:
    """Group tickets into connected components, linking those with records that share a name and father's name."""
    variants_df = checkpointed(_get_name_variants(records).drop("first_seq"))
    names_df = variants_df.dropna()
    min_tickets_df = names_df.groupBy("name", "father").agg(
        F.min("hallticket").alias("parent"), count("*").alias("n")
    )
    edges_df = salted_join(
        names_df,
        min_tickets_df.filter(col("n") > 1),
        ["name", "father"],
        ["hallticket"],
    )
    components_df = connected_components(
        edges_df.withColumnRenamed("hallticket", "node").filter(
            col("node") != col("parent")
        )
    )

    sizes_df = components_df.groupBy("parent").agg((count("*") + 1).alias("n_tickets"))
    linked_df = salted_join(components_df, sizes_df, ["parent"], ["node"]).unionByName(
        sizes_df.withColumn("node", col("parent"))
    )
    tickets_df = variants_df.select(col("hallticket").alias("node")).distinct()
    return tickets_df.join(linked_df, "node", "left").selectExpr(
        "node AS hallticket",
        "coalesce(parent, node) AS person_ticket",
        "coalesce(n_tickets, 1L) AS n_tickets",
    )


def _get_name_variants(records: DataFrame) -> DataFrame:
    """Return each ticket's distinct normalised (name, father) pairs, with the first ``seq`` of each."""
    names_df = records.filter(has_ticket()).select(
        ticket_column(),
        "seq",
        *(
            normalise_text(f"student.{field}").alias(field)
            for field in ("name", "father")
        ),
    )
    return names_df.groupBy("hallticket", "name", "father").agg(
        F.min("seq").alias("first_seq")
    )


def _bucket_tickets_by_name(students_df: DataFrame) -> DataFrame:
    """Hash each name variant's tickets into buckets. Its lowest ticket is its ``id`` and always goes in bucket 0."""
    variant_keys = ["college", "name", "father"]
    students_df = checkpointed(students_df)
    sizes_df = students_df.groupBy(*variant_keys).agg(
        F.min("hallticket").alias("id"), count("*").alias("n_tickets")
    )
    hash_bucket = pmod(
        xxhash64("hallticket"), ceil(col("n_tickets") / TICKETS_PER_BUCKET)
    )
    bucket = (
        when(col("hallticket") == col("id"), 0).otherwise(hash_bucket).alias("bundle")
    )
    grouped = salted_join(students_df, sizes_df, variant_keys, ["hallticket"]).groupBy(
        *variant_keys, "id", "n_tickets", bucket
    )
    return grouped.agg(collect_list("hallticket").alias("tickets"))


def _bounded_edit_distance(field: str) -> Column:
    """Return the Levenshtein distance between a pair's ``field`` values, stopping early with null above ``MAX_EDITS``."""
    return nullif(levenshtein(f"{field}_a", f"{field}_b", MAX_EDITS), lit(-1))
