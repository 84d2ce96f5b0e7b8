"""Jobs about people over all stores: what is held on each, and their erasure.

A person is known by email, compared without surrounding white space and letter case, and by
username, compared as it is.  An API body can name several people, a message one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.profile import is_json, path_text
from recordflow.functions.text import normalize_key
from recordflow.operators.skew import dealt_out
from recordflow.session import read_table
from recordflow.sinks.journal import Journal
from recordflow.sources.api import allow_repeated_keys
from recordflow.sources.topic import MESSAGE_ID, classified_messages

ROW_STORES = ("landing_users", "staged_users", "secret_users", "keyed_users")
STORES = ("api_responses", "topic_messages", *ROW_STORES, "user_details")


def person_email(email: Column) -> Column:
    """The email that names a person; null for a blank one."""
    return F.nullif(normalize_key(email), F.lit(""))


def people_in_fetches(log: DataFrame) -> DataFrame:
    """``fetch_id`` and ``people`` (email, username), all that its body names, once per fetch."""
    allow_repeated_keys(log)
    results = F.try_variant_get(F.try_parse_json("body"), "$.results", "array<variant>")
    people = F.transform(results, lambda r: F.struct(person_email(path_text(r, "$.email")).alias("email"),
                                                     path_text(r, "$.login.username").alias("username")))
    return log.select("fetch_id", F.when(is_json(F.col("body")), people).alias("people")).dropDuplicates(["fetch_id"])


def person_data_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per person, the number of records in every store; zero where a store holds none.

    Every store gives rows of a person and the store's name; they are counted together, in
    one shuffle of partial counts.
    """
    tables = {name: read_table(spark, root, name) for name in STORES}
    found = {
        "fetches": people_in_fetches(tables["api_responses"]).select(
            F.explode(F.array_distinct(F.transform("people", lambda p: p["email"]))).alias("email")),
        "messages": classified_messages(tables["topic_messages"]).select(person_email(F.col("email")).alias("email")),
        "details": tables["user_details"].select(F.col("critical_user_id").alias("id")).join(
            tables["secret_users"], "id").select(person_email(F.col("email")).alias("email")),
    }
    for kind, name in (("landing", "landing_users"), ("staged", "staged_users"), ("identity", "secret_users"),
                       ("keyed", "keyed_users")):
        found[kind] = tables[name].select(person_email(F.col("email")).alias("email"))
    rows = reduce(DataFrame.unionByName, [r.withColumn("kind", F.lit(k)) for k, r in found.items()])
    kinds = ("fetches", "messages", "landing", "staged", "identity", "details", "keyed")
    return rows.where(F.col("email").isNotNull()).groupBy("email").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in kinds])


def _named(rows: DataFrame, requests: DataFrame, ids: list[str]) -> DataFrame:
    """The ``ids`` of rows whose ``email`` or ``username`` a request has."""
    found = [rows.where(F.col(key).isNotNull()).join(dealt_out(requests.select(key).where(F.col(key).isNotNull()).distinct()),
                                                     key, "left_semi").select(*ids) for key in ("email", "username")]
    return found[0].unionByName(found[1]).distinct()


def erase(spark: SparkSession, tables: dict[str, DataFrame], requests: DataFrame, lake: str, run_id: str) -> DataFrame:
    """Write all ``tables`` anew below ``lake``, without the records of the people in ``requests``.

    ``tables`` has the stores named in :data:`STORES`; ``requests`` has ``email`` and
    ``username``, of which one may be null.  A fetch is erased if any profile in its body is
    of such a person, and an attribute row if its identity row is.  Bodies and messages that
    are not JSON objects are of nobody.

    The new tables lie in ``<lake>/<run_id>/<store>``.  They count only from the moment when
    the last is complete (see :func:`current_tables`), so readers never see some stores with
    and some without a person.  A run that stopped is repeated with the same arguments: it
    keeps the tables that were complete, and writes the others again.  The old tables still
    hold the people; their owner removes them after this.  Returns per ``store`` the number
    of records ``erased`` and ``kept``.
    """
    folder = f"{lake}/{run_id}"
    journal = Journal(spark, f"{folder}/_steps")
    wanted_path = f"{folder}/_requests"
    # Kept for the run, so that a repeated one erases the same people from all stores.
    journal.once("requests", lambda: requests.select(
        person_email(F.col("email")).alias("email"), "username").distinct().write.mode("overwrite").parquet(wanted_path))
    wanted = spark.read.parquet(wanted_path)

    def write(store: str, keys: list[str], erased: DataFrame) -> None:
        """Write a store without the rows whose ``keys`` are in ``erased``, and the counts of records."""
        erased.write.mode("overwrite").parquet(f"{folder}/_erased/{store}")
        gone = spark.read.parquet(f"{folder}/_erased/{store}")
        rows = tables[store]
        rows.join(gone, keys, "left_anti").select(rows.columns).write.mode("overwrite").parquet(f"{folder}/{store}")
        kept = spark.read.schema(rows.schema).parquet(f"{folder}/{store}").select(keys).distinct().count()
        _count(store, gone.count(), kept)

    def write_rows(store: str) -> None:
        """The same for a store whose rows have no key: rows are matched by the person itself."""
        rows, key = tables[store], "_person_email"
        left = rows.withColumn(key, person_email(F.col("email")))
        for column, request in ((key, "email"), ("username", "username")):
            people = dealt_out(wanted.select(F.col(request).alias("_wanted")).where("_wanted is not null").distinct())
            left = left.join(people, F.col(column) == F.col("_wanted"), "left_anti")
        left.select(rows.columns).write.mode("overwrite").parquet(f"{folder}/{store}")
        kept = spark.read.schema(rows.schema).parquet(f"{folder}/{store}").count()
        _count(store, rows.count() - kept, kept)

    def _count(store: str, erased: int, kept: int) -> None:
        spark.createDataFrame([(store, erased, kept)], "store STRING, erased BIGINT, kept BIGINT").write.mode(
            "overwrite").parquet(f"{folder}/_counts/of={store}")

    fetched = people_in_fetches(tables["api_responses"]).select("fetch_id", F.explode("people").alias("p")).select(
        "fetch_id", "p.email", "p.username")
    sent = classified_messages(tables["topic_messages"]).select(
        *MESSAGE_ID, person_email(F.col("email")).alias("email"), "username")
    identity = tables["secret_users"].select("id", person_email(F.col("email")).alias("email"), "username")
    journal.once("api_responses", lambda: write("api_responses", ["fetch_id"], _named(fetched, wanted, ["fetch_id"])))
    journal.once("topic_messages", lambda: write("topic_messages", list(MESSAGE_ID), _named(sent, wanted, list(MESSAGE_ID))))
    for store in ROW_STORES:
        journal.once(store, lambda: write_rows(store))

    def write_details() -> None:
        rows, people = tables["user_details"], _named(identity, wanted, ["id"]).withColumnRenamed("id", "critical_user_id")
        rows.join(people, "critical_user_id", "left_anti").select(rows.columns).write.mode("overwrite").parquet(
            f"{folder}/user_details")
        kept = spark.read.schema(rows.schema).parquet(f"{folder}/user_details").count()
        _count("user_details", rows.count() - kept, kept)

    journal.once("user_details", write_details)
    Journal(spark, f"{lake}/_complete").enter(run_id)
    return spark.read.parquet(f"{folder}/_counts").select("store", "erased", "kept")


def current_tables(spark: SparkSession, tables: dict[str, DataFrame], lake: str, run_id: str) -> dict[str, DataFrame]:
    """The tables that the erasure ``run_id`` wrote if it is complete, else ``tables``."""
    if not Journal(spark, f"{lake}/_complete").has(run_id):
        return tables
    return {name: spark.read.schema(rows.schema).parquet(f"{lake}/{run_id}/{name}") for name, rows in tables.items()}
