"""All addresses, numbers and names in this module are synthetic test data."""

import hashlib
import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import pii, queries
from earshot.llm.kernels.personal_data import find_entities
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_extra_columns,
)


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def passes_luhn(digits: str) -> bool:
        doubled = "".join(
            str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits))
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = "a é @ . + - ( ) 0 1 255 256 4111 1111 x.y 10.0.0.1 ٣".split() + [
    " ",
    "\n",
]


@settings(max_examples=1_000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_entities_match_reference_regexes(texts):
    entities = find_entities([text.encode() for text in texts], None)["entities"]
    assert [{row[:3] for row in rows} for rows in entities] == [
        set(reference_spans(t)) for t in texts
    ]


def test_finds_spans_in_edge_case_and_long_texts(spark):
    texts = [
        "🙂 ann@mail.example, 192.0.2.1 but not 192.0.2.256 or 4111 1111 1111 1112",
        "+3056 930902 5904 is a phone and a card",
        "a" * 400_000 + "@ " + "0" * 400_000 + " bob@mail.example",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_extra_columns(
        documents(spark, texts), "spans", "row", "kind", "findings"
    )
    actual = [
        [(s.kind, s.start, s.end) for s in row.spans]
        for row in by_id(pii.find_spans(docs_df))
    ]
    assert actual[:2] == [
        reference_spans(texts[0]),
        [("phone", 0, 17), ("card", 1, 17)],
    ]
    assert actual[2:] == [[("email", 800_003, 800_019)]] + [[]] * len(EDGE_CASE_TEXTS)


def test_disclosing_terms_are_generalised_or_removed(spark, as_if_huge):
    rng = random.Random(1)
    disclosing_texts = [
        f"{generate_text(rng, 4)} Qxzarn harbourine common eve@mail.example"
        for _ in range(12)
    ]
    clean_texts = [f"harvest common {generate_text(rng, 60)}" for _ in range(30)]
    duplicate_texts = ["wyvern 192.0.2.7"] * 10
    other_texts = ["ask Qxzarn", "Gout flares", "+3056 930902 5904!", None]
    texts = [*disclosing_texts, *clean_texts, *duplicate_texts, *other_texts]
    ids = [*range(len(texts) - 2), None, 0]
    sanitised_df = pii.sanitise(
        documents(spark, texts, ids), pii.DisclosureConfig(protected=["gout"])
    )

    replacement = (
        "Qxzarn harbourine common eve@mail.example",
        "<REMOVED> har* common <EMAIL>",
    )
    expected = (
        [text.replace(*replacement) for text in disclosing_texts]
        + clean_texts
        + ["wyvern <IP>"] * 10
    )
    expected += ["ask <REMOVED>", "<PROTECTED> flares", "<PHONE>!", None]
    assert sorted(map(tuple, sanitised_df.collect()), key=str) == sorted(
        zip(ids, expected), key=str
    )


def collect_flagged_words(spark, texts: list[str]) -> list[set[str]]:
    return [
        {
            row.text[s.start : s.end]
            for s in row.spans
            if s.kind in ("generalised", "removed")
        }
        for row in by_id(pii.find_spans(documents(spark, texts)))
    ]


def test_flags_disclosing_terms_at_any_distance_from_entity(spark):
    filler = "and so on " * 20
    distant_texts = [f"Qxzarn {n} {filler} eve@mail.example" for n in range(3)]
    mixed_texts = [
        f"Wyxmoor {n} {filler * (n < 2)} bob@mail.example" for n in range(10)
    ]
    clean_texts = [f"{n} {filler}" for n in range(10)]
    expected = [{"Qxzarn"}] * 3 + [{"Wyxmoor"}] * 10 + [set()] * 10
    assert (
        collect_flagged_words(spark, distant_texts + mixed_texts + clean_texts)
        == expected
    )


def test_duplicate_texts_count_once_in_disclosure_statistics(spark):
    disclosing_texts = [f"Qxzarn {n} eve@mail.example" for n in range(6)] + [
        "ask Qxzarn"
    ] * 20
    ambiguous_texts = [f"Wyxmoor {min(n, 2)} bob@mail.example" for n in range(30)] + [
        "ask Wyxmoor"
    ]
    assert (
        collect_flagged_words(spark, disclosing_texts + ambiguous_texts)
        == [{"Qxzarn"}] * 26 + [set()] * 31
    )


def test_name_inside_email_address_does_not_count_against_disclosure(spark):
    texts = [f"{'Qxzarn' * (n < 3)} {n} qxzarn@mail.example" for n in range(8)]
    sanitised_texts = [row.text for row in by_id(pii.sanitise(documents(spark, texts)))]
    assert sanitised_texts == [f"{'<REMOVED>' * (n < 3)} {n} <EMAIL>" for n in range(8)]


def test_pruning_keeps_all_disclosing_term_entity_pairs(spark, as_if_huge):
    rng, tokens_by_text = random.Random(2), {}
    for _ in range(150):
        person_ids = rng.sample(range(40), rng.randint(0, 3))
        words = [f"w{n}" for n in [*person_ids, *rng.sample(range(300), 2)]]
        entities = [
            f"{n}@{host}.example"
            for n in person_ids
            for host in "ab"
            if rng.random() < 0.9
        ]
        tokens_by_text[" ".join([*words, "so " * 10, *entities])] = set(words), set(
            entities
        )

    def is_disclosing(word: str) -> bool:
        entity_sets = [
            entities for words, entities in tokens_by_text.values() if word in words
        ]
        max_support = max(
            (
                sum(e in entity_set for entity_set in entity_sets)
                for e in set().union(*entity_sets)
            ),
            default=0,
        )
        return max_support >= 3 and math.log2(len(entity_sets) / max_support) <= 0.25

    texts = [*tokens_by_text, *rng.choices(list(tokens_by_text), k=60)]
    expected = [set(filter(is_disclosing, tokens_by_text[text][0])) for text in texts]
    assert any(expected) and collect_flagged_words(spark, texts) == expected


def test_handles_duplicate_rows_and_empty_input(spark):
    docs_df = documents(spark, ["at 192.0.2.7"] * 2, [5, 5])
    assert [row.text for row in pii.sanitise(docs_df).collect()] == ["at <IP>"] * 2
    assert pii.sanitise(documents(spark, [])).isEmpty()


def test_report_matches_reference_on_sample_data(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    for row in (
        queries.personal_data_spans(spark, medium_dir).join(docs_df, "doc_id").collect()
    ):
        base_spans = [":".join(map(str, span)) for span in reference_spans(row.text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(base_spans)
        assert set(base_spans) <= set(row.spans.split(",")) and bool(
            base_spans
        ) == bool(row.spans)
