from pyspark.sql.functions import col

from earshot.llm.spans import apply_text_edits
from tests.llm.corpus import uses_python_udf

CASES = [
    ("abcdefgh", [(0, 6, "1"), (1, 2, "2"), (3, 7, "3"), (7, 8, "4")], "14"),
    ("﻿🙂a﻿b\x00", [(2, 3, "é"), (4, 5, "")], "﻿🙂é﻿\x00"),
    (
        "ab" * 50_000,
        [(start, start + 1, "c") for start in range(0, 100_000, 2)],
        "cb" * 50_000,
    ),
    ("same", [], "same"),
    (None, [], None),
]


def test_edits_use_code_point_offsets_and_merge_overlaps(spark):
    edits_type = "ARRAY<STRUCT<start: INT, end: INT, replacement: STRING>>"
    cases_df = spark.createDataFrame(
        CASES, f"text STRING, edits {edits_type}, expected STRING"
    )
    result_df = cases_df.select(apply_text_edits(col("edits")))
    assert [row[0] for row in result_df.collect()] == [case[2] for case in CASES]
    assert not uses_python_udf(result_df)
