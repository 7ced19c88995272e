"""A standing warehouse that grows by one run folder at a time.

Every table is a list of parts, folders of Parquet files that are written once
and never changed. A load reads the newest run folder only and adds parts; a
commit then names the parts of all tables together, so readers see the state
before a load or after it, and a load that fails leaves no trace in either.

Transactions and the order fact are append-only: their parts lie beside each
other, one a load. Customers, products and the customer lookup are upserted;
their parts hold what a load exported, and the newest part that has a key gives
its row. When a table has gathered ``MERGE_PARTS`` parts, the next load writes
it as one, so reading stays cheap however long the warehouse stands.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeline.functions.columns import cust_type, date_key, parse_date_text
from storeline.operators import warehouse as wh
from storeline.operators.dealing import LINES, spread
from storeline.operators.ids import assign_dense_ids
from storeline.operators.lines import pick_one
from storeline.operators.marts import FACT_COLUMNS
from storeline.operators.quality import key_report
from storeline.sources.tables import read_if_written

MERGE_PARTS = 16
COMMITS = ("version long, folder string, table_name string, part string, place int, "
           "rows_before long, inserted long, updated long, rows_after long")
KEYS = {"cust1": ["unique_id"], "cust2": ["unique_id"], "products": ["product_id"],
        "customers_lookup": ["kind", "unique_id"], "transactions": ["transaction_id"], "fct_order": ["transaction_id"]}
APPENDED = ("transactions", "fct_order")
EXPORTS = {"cust1": wh.CUST1_COLUMNS, "cust2": wh.CUST2_COLUMNS, "products": wh.PRODUCT_COLUMNS}


@dataclass(frozen=True)
class Version:
    """One committed state: each table's parts, oldest first, and row count."""

    number: int
    parts: dict[str, list[str]]
    rows: dict[str, int]


class FailedKeys(ValueError):
    """Key tests failed; nothing was published."""


class StandingWarehouse:
    """The warehouse under one folder of shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    # ------------------------------------------------------------- reading

    def current(self) -> Version:
        """The newest committed state; an empty one before the first load."""
        commits = read_if_written(self.spark, COMMITS, f"{self.root}/_commits")
        number = commits.agg(F.max("version")).first()[0] if commits is not None else None
        if number is None:
            return Version(0, {}, {})
        parts, rows = {}, {}
        for r in commits.where(F.col("version") == number).orderBy("table_name", "place").collect():
            parts.setdefault(r.table_name, []).append(r.part)
            rows[r.table_name] = r.rows_after
        return Version(number, parts, rows)

    def read(self, table: str, version: Version | None = None) -> DataFrame | None:
        """A table of the published state, None if nothing was ever loaded."""
        version = version or self.current()
        parts = version.parts.get(table)
        if not parts:
            return None
        if table in APPENDED:
            return self.spark.read.parquet(*[f"{self.root}/{p}" for p in parts])
        held = [self.spark.read.parquet(f"{self.root}/{p}").withColumn("_place", F.lit(i)) for i, p in enumerate(parts)]
        return newest(held, KEYS[table])

    def tables(self, version: Version | None = None) -> dict[str, DataFrame]:
        """All tables of the published state, as dashboards and marts read them."""
        version = version or self.current()
        out = {name: self.read(name, version) for name in version.parts}
        if "customers_lookup" in out:
            kind = F.col("kind")
            out["customers_lookup"] = out["customers_lookup"].select(
                "customer_id", F.when(kind == "Cust1", F.col("unique_id")).alias("cust1_id"),
                F.when(kind == "Cust2", F.col("unique_id")).alias("cust2_id"), "segment_id", "run_id")
        return out

    def report(self, version: Version | None = None) -> DataFrame:
        """What the load of a version (by default the newest) changed in each table."""
        commits = self.spark.read.schema(COMMITS).parquet(f"{self.root}/_commits")
        return commits.where((F.col("version") == (version or self.current()).number) & (F.col("place") == 0)).select(
            "table_name", "rows_before", "inserted", "updated", "rows_after")

    # ------------------------------------------------------------- loading

    def load(self, folder: str, cust1: DataFrame, cust2: DataFrame, products: DataFrame,
             transactions: DataFrame) -> Version:
        """Bring the warehouse up to date with the run files of a folder.

        Exported customers and products overwrite their rows. A source id new to
        the lookup gets the next surrogate key. A line whose transaction is not
        stored yet is appended once if its customer is known, and the order fact
        gains a row for it with the segment its customer has now. Rows without
        their key never load. The new parts' keys are tested before anything is
        published. Loading a folder again changes no row and adds none. Several
        folders given at once, oldest first as ``run_time`` says, add the same
        rows as one after another. One load runs at a time.
        """
        before = self.current()
        made = {name: self._write(name, before, self._exported(name, df, before))
                for name, df in (("cust1", cust1), ("cust2", cust2), ("products", products))}
        made["customers_lookup"] = self._write("customers_lookup", before, self._lookup_part(before, cust1, cust2))
        lookup = self._with(before, "customers_lookup", made["customers_lookup"])
        made["transactions"] = self._write("transactions", before, self._new_lines(before, transactions, lookup))
        made["fct_order"] = self._write("fct_order", before, order_rows(self._part(made["transactions"]), lookup))
        self._test(made)
        return self._publish(before, folder, made)

    def refresh_orders(self) -> Version:
        """Build the whole order fact again from the stored transactions, with
        the segments that customers have now, and publish it as one part."""
        before = self.current()
        if not before.parts:
            return before
        fact = order_rows(self.read("transactions", before), self.read("customers_lookup", before))
        part = self._write("fct_order", before, fact)
        changes = {table: (n, 0, 0, n) for table, n in before.rows.items()}
        held, rows = before.rows["fct_order"], self._part(part).count()
        changes["fct_order"] = (held, rows - held, held, rows)
        return self._commit("full refresh", before.parts | {"fct_order": [part]}, changes, before)

    def _part(self, part: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{part}")

    def _write(self, table: str, before: Version, rows: DataFrame) -> str:
        """Write a part under a name of its own, so that what a failed load left
        is never read, changed or removed."""
        part = f"{table}/{before.number + 1:06}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.root}/{part}")
        return part

    def _with(self, before: Version, table: str, part: str) -> DataFrame:
        """An upserted table as it will be with one more part."""
        return self.read(table, Version(before.number, {table: [*before.parts.get(table, []), part]}, {}))

    def _exported(self, table: str, run: DataFrame, before: Version) -> DataFrame:
        """The latest exported row of each key. ``first_run_id`` stays that of
        the run which first brought the key."""
        rows = wh.upsert(None, wh.conform(run, EXPORTS[table]), KEYS[table], EXPORTS[table])
        held = self.read(table, before)
        if held is None:
            return rows
        first = held.select(*KEYS[table], F.col("first_run_id").alias("_first"))
        return rows.join(first, KEYS[table], "left").withColumn("first_run_id", F.coalesce("_first", "first_run_id")).drop("_first")

    def _lookup_part(self, before: Version, cust1: DataFrame, cust2: DataFrame) -> DataFrame:
        """Lookup rows of all exported customers: the key they have, or the next
        free ones in order of run, kind and id."""
        exported = wh.source_ids(cust1, cust2).withColumn(
            "kind", F.when(F.col("kind_order") == 1, "Cust1").otherwise("Cust2")).withColumnRenamed("source_id", "unique_id")
        held = self.read("customers_lookup", before)
        new, last = exported, 0
        columns = ["kind", "unique_id", "customer_id", "segment_id", "run_id", "first_run_time"]
        if held is not None:
            keys = held.select("kind", "unique_id", "customer_id", F.col("first_run_time").alias("_first"))
            last = held.agg(F.max("customer_id")).first()[0] or 0
            known = exported.join(keys, ["kind", "unique_id"]).withColumn("first_run_time", F.col("_first")).select(columns)
            new = exported.join(keys, ["kind", "unique_id"], "left_anti")
        new = assign_dense_ids(new, ["first_run_time", "first_run_id", "kind", "unique_id"], last, "customer_id").select(columns)
        return new if held is None else known.unionByName(new)

    def _new_lines(self, before: Version, transactions: DataFrame, lookup: DataFrame) -> DataFrame:
        """One row for each transaction that is not stored yet and has a row
        whose customer was exported by then: the earliest such row. Ids rise from
        run to run, so most stored parts are passed over by their range of ids."""
        lines = transactions.where("transaction_id is not null and unique_id is not null").withColumn(
            "kind", cust_type("cust_type"))
        stored = self.read("transactions", before)
        if stored is not None:
            low, high = lines.agg(F.min("transaction_id"), F.max("transaction_id")).first()
            held = stored.where(F.col("transaction_id").between(low, high)) if low is not None else stored.limit(0)
            lines = lines.join(held.select("transaction_id"), "transaction_id", "left_anti")
        customers = lookup.select("kind", "unique_id", "customer_id", "first_run_time")
        known = lines.join(customers, ["kind", "unique_id"]).where("first_run_time <= run_time")
        known = spread(known, transactions.count(), LINES, "transaction_id")
        return pick_one(known, ["transaction_id"], [F.col("run_time"), F.col("run_id")]).select(
            "transaction_id", "customer_id", "product_id", "unit_price", "quantity",
            parse_date_text("date_purchased").alias("date_purchased"), "category", "run_id")

    def _test(self, made: dict[str, str]) -> None:
        failed = []
        for table, part in made.items():
            found = key_report(table, self._part(part), KEYS[table]).first()
            failed += [f"{table}: {n} {what}" for n, what in ((found.null_keys, "null keys"), (found.duplicate_keys, "repeated keys")) if n]
        if failed:
            raise FailedKeys("; ".join(failed))

    def _publish(self, before: Version, folder: str, made: dict[str, str]) -> Version:
        parts, changes = {}, {}
        for table, part in made.items():
            new = self._part(part)
            exported, held, known = new.count(), before.rows.get(table, 0), 0
            if table not in APPENDED and held:
                known = new.join(self.read(table, before).select(*KEYS[table]), KEYS[table], "left_semi").count()
            parts[table] = [*before.parts.get(table, []), part]
            changes[table] = (held, exported - known, known, held + exported - known)
            if table not in APPENDED and len(parts[table]) > MERGE_PARTS:
                parts[table] = [self._write(table, before, self._with(before, table, part))]
        return self._commit(folder, parts, changes, before)

    def _commit(self, folder: str, parts: dict[str, list[str]], changes: dict[str, tuple], before: Version) -> Version:
        """Name the parts of all tables at once: one small file, written last."""
        number = before.number + 1
        listed = [(number, folder, table, part, i, *changes[table]) for table, held in parts.items() for i, part in enumerate(held)]
        self.spark.createDataFrame(listed, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        return Version(number, parts, {table: c[3] for table, c in changes.items()})


def newest(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """One row for each key, from the newest part that has it."""
    if len(parts) == 1:
        return parts[0].drop("_place")
    by_key = Window.partitionBy(*keys).orderBy(F.col("_place").desc())
    rows = reduce(DataFrame.unionByName, parts)
    return rows.withColumn("_rn", F.row_number().over(by_key)).where("_rn = 1").drop("_rn", "_place")


def order_rows(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Order fact rows of transactions. One customer may hold many lines; the
    lookup has one row a customer, so Spark can split a skewed join."""
    segments = lookup.select("customer_id", "segment_id")
    return lines.join(segments, "customer_id").withColumn("date_key", date_key("date_purchased")).select(*FACT_COLUMNS)
