"""Replace the text spans that an operator has annotated."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_max,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    size,
    sort_array,
    substring,
    transform,
    when,
)

from earshot.llm.documents import let, clean_utf8_text

# A fixed-width encoding allows O(1) indexing. Its decoder expects, and strips, a byte order mark.
_FIXED_WIDTH = "UTF-32"
_WIDTH = 4
_MARK = b"\x00\x00\xfe\xff"


def apply_text_edits(edits: Column) -> Column:
    """Apply ``edits`` (``start``, ``end``, ``replacement``; sorted by start) to the ``text`` column.

    Offsets are in code points and end-exclusive. Overlapping edits are merged and use the first
    edit's replacement. Null text and text without edits are unchanged.
    """

    def rewrite(encoded_text: Column, end_offsets: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(encoded_text, _WIDTH * start + 1, _WIDTH * (end - start))
            return decode(concat(lit(_MARK), chunk), _FIXED_WIDTH)

        # Ends are sorted independently, so edit i overlaps no earlier edit if i edits end by its start.
        def render_segment(edit: Column, index: Column) -> Column:
            segment = concat(
                slice_text(end_offsets[index], edit["start"]), edit["replacement"]
            )
            return when(edit["start"] >= end_offsets[index], segment)

        suffix = slice_text(array_max(end_offsets), length(clean_utf8_text()))
        return concat_ws("", transform(edits, render_segment), suffix)

    encoded_text = encode(clean_utf8_text(), _FIXED_WIDTH)
    end_offsets = sort_array(array_append(edits["end"], 0))
    rewritten = let(
        encoded_text,
        lambda encoded: let(end_offsets, lambda ends: rewrite(encoded, ends)),
    )
    return when(size(edits) > 0, rewritten).otherwise(col("text"))
