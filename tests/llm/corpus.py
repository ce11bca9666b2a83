"""Small test corpora and helpers. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "ÉCOLE école Straße 東京 🙂 no\u00a0break\u2028line",
    "nul\x00byte \ufffd it's 'quoted' <|endoftext|>",
    "again and again and again and again and again",
    "same line\nsame line\n\n \n \nsame line\r\nSame line",
]


def documents(spark, texts: list, ids: list | None = None) -> DataFrame:
    """Build a multi-partition DataFrame of texts, with ``ids`` or list indices as ``doc_id``."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one that needs quoting."""
    return docs.selectExpr("*", *[f"'extra' AS `{name}`" for name in (*names, "a.b c")])


def by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu ré ño".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(str(Path(data_dir, "documents.parquet"))).create_view(
            "documents"
        )
        return conn.sql(sql).to_arrow_table()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
