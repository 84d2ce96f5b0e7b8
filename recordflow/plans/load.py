"""The split load: staging rows into the identity and attribute tables.

Per staging row (all comparisons exact text):

parent (identity table)
    ``rejected`` when a required identity column is null or too long;
    ``skipped`` when its email or username is already in the identity table;
    ``rejected`` when its id is already an identity id (a different person);
    otherwise, in ascending id, ``inserted`` unless an earlier inserted row
    shares its email or username (then ``skipped``).
child (attribute table)
    The parent exists when it was inserted now, or the identity table holds
    this id with the same email.  ``inserted`` when the parent exists and no
    attribute row has this id as ``critical_user_id``; ``skipped`` when one
    does; otherwise ``rejected`` (it would break the foreign key).
    Inserted children get ids continuing after the attribute table's largest.

A second run over the same staging rows inserts nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.ordering import dense_ordinals
from recordflow.operators.rules import breaks_length
from recordflow.operators.unique import first_wins, held_by_target
from recordflow.session import cut_lineage, read_table, scratch_path
from recordflow.sinks.commit import LOADS_SCHEMA, commit_pair, committed
from recordflow.sinks.parquet import ensure_tables, read_or_empty
from recordflow.specs import ATTRIBUTE_FIELDS, IDENTITY, IDENTITY_FIELDS, TARGET_TABLES

OUTCOMES = ("inserted", "skipped", "rejected")


def split_load_outcomes(staged: DataFrame, identity: DataFrame, details: DataFrame) -> DataFrame:
    """Staging rows with ``parent_outcome``, ``child_outcome`` and ``detail_id``."""
    s = staged
    required_null = F.col("first_name").isNull() | F.col("last_name").isNull() \
        | F.col("email").isNull() | F.col("username").isNull()
    invalid = required_null | breaks_length(IDENTITY.lengths)
    held_key = held_by_target(s.select("id", "email", "username"), identity,
                              ["email", "username"], ["id"], "_held_key").select("id", "_held_key")
    id_taken = identity.select("id", F.lit(True).alias("_id_taken"))
    same_person = identity.select("id", F.col("email").alias("_held_email"))
    m = (s.withColumn("_invalid", invalid)
         .join(held_key, "id", "left")
         .join(id_taken, "id", "left")
         .join(same_person, "id", "left"))
    early = (F.when(F.col("_invalid"), F.lit("rejected"))
             .when(F.col("_held_key"), F.lit("skipped"))
             .when(F.col("_id_taken").isNotNull(), F.lit("rejected")))
    m = m.withColumn("_early", early)
    cand = m.where(F.col("_early").isNull()).select("id", "email", "username")
    kept = first_wins(cand, ["email", "username"], ["id"]).select("id", "kept")
    m = m.join(kept, "id", "left")
    parent = F.coalesce(F.col("_early"), F.when(F.col("kept"), F.lit("inserted")).otherwise(F.lit("skipped")))
    m = m.withColumn("parent_outcome", parent)
    has_child = details.select(F.col("critical_user_id").alias("id")).distinct().withColumn("_has_child", F.lit(True))
    m = m.join(has_child, "id", "left")
    parent_exists = (F.col("parent_outcome") == "inserted") | F.coalesce(
        F.col("_held_email") == F.col("email"), F.lit(False))
    child = (F.when(parent_exists & F.col("_has_child").isNull(), F.lit("inserted"))
             .when(parent_exists, F.lit("skipped"))
             .otherwise(F.lit("rejected")))
    m = m.withColumn("child_outcome", child)
    top = details.agg(F.max("id").alias("m")).first()["m"] or 0
    inserted = dense_ordinals(m.where(F.col("child_outcome") == "inserted").select("id"),
                              ["id"], "detail_id", start=int(top) + 1)
    out = m.join(inserted, "id", "left")
    return out.select(*staged.columns, "parent_outcome", "child_outcome", "detail_id")


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "staged_users"), read_table(spark, root, "secret_users"),
            read_table(spark, root, "user_details"))


def split_load(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Load new parents and children into ``lake`` as one commit; return each staging row's outcome.

    An empty staging table skips the load.
    """
    lake = lake or scratch_path(spark, "split")
    staged, identity, details = _inputs(spark, root)
    out = cut_lineage(split_load_outcomes(staged, *_current(identity, details, lake)))
    if not out.isEmpty():
        _write(out, lake, uuid.uuid4().hex)
    return out.select("id", "parent_outcome", "child_outcome", "detail_id")


def load_counts_of(outcomes: DataFrame) -> DataFrame:
    """Rows offered, inserted, skipped and rejected per target; offered = the sum of the rest."""
    per_target = outcomes.select(F.explode(F.array(
        F.struct(F.lit("identity").alias("target"), F.col("parent_outcome").alias("o")),
        F.struct(F.lit("attribute").alias("target"), F.col("child_outcome").alias("o")))).alias("x"))
    agg = per_target.groupBy("x.target").agg(
        F.count(F.lit(1)).alias("offered"),
        *[F.count_if(F.col("x.o") == o).alias(o) for o in OUTCOMES])
    targets = outcomes.sparkSession.createDataFrame([("identity",), ("attribute",)], "target STRING")
    return targets.join(agg, "target", "left").fillna(0, ["offered", *OUTCOMES])


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the split load per target table."""
    return load_counts_of(split_load_outcomes(*_inputs(spark, root)))


IDENTITY_SCHEMA = "id BIGINT, first_name STRING, last_name STRING, email STRING, username STRING"
ATTRIBUTE_SCHEMA = ("id BIGINT, critical_user_id BIGINT, gender STRING, address STRING, postcode STRING, "
                    "dob TIMESTAMP_NTZ, registered TIMESTAMP_NTZ, phone STRING, picture STRING")


def _current(identity: DataFrame, details: DataFrame, lake: str) -> tuple[DataFrame, DataFrame]:
    """The identity and attribute tables with the rows of the committed loads in ``lake``."""
    spark = identity.sparkSession
    return (identity.select(*IDENTITY_SCHEMA_COLS).unionByName(
                committed(spark, lake, "identity", IDENTITY_SCHEMA).drop("load_id")),
            details.select(*ATTRIBUTE_SCHEMA_COLS).unionByName(
                committed(spark, lake, "attribute", ATTRIBUTE_SCHEMA).drop("load_id")))


def _write(outcomes: DataFrame, lake: str, load_id: str, fail_between: bool = False) -> dict:
    """Commit the rows that ``outcomes`` inserts."""
    parents = outcomes.where(F.col("parent_outcome") == "inserted").select("id", *IDENTITY_FIELDS)
    children = outcomes.where(F.col("child_outcome") == "inserted").select(
        F.col("detail_id").alias("id"), F.col("id").alias("critical_user_id"), *ATTRIBUTE_FIELDS)
    return commit_pair(parents, children, lake, load_id, fail_between=fail_between)


def run_split_load(staged: DataFrame, identity: DataFrame, details: DataFrame, lake: str,
                   load_id: str, fail_between: bool = False) -> dict:
    """Insert new parents and children as one committed load under ``lake``.

    ``identity`` and ``details`` are the current tables; the committed
    loads in ``lake`` are added to them, so a rerun inserts nothing.  An
    empty staging table skips the load.
    """
    if staged.isEmpty():
        return {"load_id": load_id, "skipped": True}
    # Stored, so that a lost executor can't number the children anew between the two writes.
    out = cut_lineage(split_load_outcomes(staged, *_current(identity, details, lake)))
    result = _write(out, lake, load_id, fail_between)
    result["counts"] = [r.asDict() for r in load_counts_of(out).collect()]
    return result


IDENTITY_SCHEMA_COLS = ["id", *IDENTITY_FIELDS]
ATTRIBUTE_SCHEMA_COLS = ["id", "critical_user_id", *ATTRIBUTE_FIELDS]


def atomic_split_commit(spark: SparkSession, root: str, lake: str | None = None,
                        load_id: str = "load-1") -> DataFrame:
    """Run the split load as one commit and return the committed loads with their row counts."""
    lake = lake or scratch_path(spark, "split")
    run_split_load(*_inputs(spark, root), lake, load_id)
    return read_or_empty(spark, f"{lake}/_loads", LOADS_SCHEMA)


def ensure_target_tables(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Create the namespaces and target tables if absent; list them with their columns."""
    location = location or scratch_path(spark, "warehouse")
    names = ensure_tables(spark, location, TARGET_TABLES)
    rows = []
    for name in names:
        for field in spark.table(name).schema.fields:
            rows.append((name, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table STRING, column STRING, type STRING")
