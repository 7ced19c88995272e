"""Column role inference for raw tables: id, datetime, categorical, numeric or
text. One aggregate pass gives every column's non-null and distinct counts;
date sniffing reads only the first values of each string column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.sources.tables import POSITION

DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def _date_share(df: DataFrame, col: str, sniff: int) -> float:
    head = df.where(F.col(col).isNotNull())
    head = head.orderBy(POSITION) if POSITION in df.columns else head  # the first rows as stored
    head = head.select(col).limit(sniff)
    ok = F.col(col).rlike(DATE_FORM) & F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd").isNotNull()
    r = head.agg(F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("d")).first()
    return (r["d"] / r["n"]) if r["n"] else 0.0


def infer_roles(df: DataFrame, cutoff: int = 50, id_hints=("id", "sku"), sniff: int = 100,
                date_share: float = 0.9, approximate: bool = False) -> list[tuple[str, str, int]]:
    """[(column, role, distinct)] in column order.

    ``approximate`` uses HyperLogLog distinct counts (cheaper on very large
    tables; then "all values distinct" is judged on the estimate).
    """
    cols = [c for c in df.columns if c != POSITION]
    dc = F.approx_count_distinct if approximate else F.count_distinct
    r = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(cols)],
               *[dc(c).alias(f"d{i}") for i, c in enumerate(cols)]).first()
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for i, c in enumerate(cols):
        n, d = r[f"n{i}"], r[f"d{i}"]
        if any(h in c.lower() for h in id_hints) or (n > 0 and d == n):
            role = "id"
        elif isinstance(types[c], T.StringType) and _date_share(df, c, sniff) > date_share:
            role = "datetime"
        elif d <= cutoff:
            role = "categorical"
        elif isinstance(types[c], NUMERIC):
            role = "numeric"
        else:
            role = "text"
        out.append((c, role, int(d)))
    return out


def roles_frame(spark: SparkSession, table: str, roles: list[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame([(table, c, r, d) for c, r, d in roles],
                                 "table_name string, column_name string, role string, distinct bigint")
