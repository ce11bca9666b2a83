"""Credential detection: broad regexes find candidates, and a random forest drops false positives.

Hashes, ids, long identifiers and placeholders resemble keys. A random forest trained on manually
labelled findings classifies each candidate by its length, character transitions, dictionary
coverage, file path and surrounding words. The trained model is compiled to a SQL expression, so a
scan uses only built-in functions and shuffles only the candidates.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
)

from earshot.functions.hashing import uniform_hash
from earshot.llm.documents import let, row_key, clean_utf8_text

# Words that are common in identifiers and placeholders, and rare in random strings.
DICTIONARY = """
    abstract access account admin application array auth base buffer build cache change class client
    code config connection context controller create data default demo dummy element error event
    example factory fake file format function handler here index insert item key list local login
    manager message model name none null number object pass path placeholder private provider public
    redacted replace request response sample secret server service session string system test token
    type update user value version word your xxx
""".split()

# Keywords before a candidate that suggest a credential or a harmless value, respectively.
SECRET_WORDS = (
    "apikey auth bearer credential key passwd password private pwd secret token".split()
)
HARMLESS_WORDS = (
    "checksum commit digest etag hash id md5 revision sha1 sha256 trace uuid".split()
)

# Context or path keywords that suggest example data, and path keywords that suggest real keys.
EXAMPLE_WORDS = (
    "docs dummy example examples fake fixtures mock readme sample test tests".split()
)
CONFIG_WORDS = (
    "conf config credentials deploy env ini prod production properties settings".split()
)

# Match a long token with letters and digits, or any value assigned to a credential-like name.
_TOKEN = "[A-Za-z0-9+/_-]"
_CANDIDATE = (
    rf"(?<!{_TOKEN})(?={_TOKEN}{{16}})(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z]){_TOKEN}++=*+"
    r"""|(?<=[:="' ])(?<=[:=] ?["']?)"""
    r"""(?<=(?i:password|passwd|pwd|secret|token|key)["']? ?[:=] ?["']?)"""
    r"""[^\s"',;]{6,}+"""
)
_CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class ForestModel:
    """A random forest with one SQL expression per tree, returning the leaf's secret probability."""

    trees: tuple[str, ...]

    def probability(self) -> Column:
        return expr(" + ".join(self.trees)) / len(self.trees)


def find_candidates(docs: DataFrame, path: Column | str | None = None) -> DataFrame:
    """Extract candidate credentials, one per row, for classification or labelling.

    The columns are ``doc_id``, ``start``, ``end``, ``value``, ``before``, ``after`` and ``path``.
    Offsets are in code points and the end is exclusive. Null or empty text has no candidates, and
    candidates from duplicate rows are deduplicated. Label these rows to train a model.
    """
    text = clean_utf8_text()
    path = lit(None) if path is None else col(path) if isinstance(path, str) else path
    matches_df = docs.filter(text.rlike("[0-9:=]")).select(
        row_key().alias("row"),
        path.cast("string").alias("path"),
        regexp_extract_all(text, lit(_CANDIDATE), 0).alias("values"),
        split(text, _CANDIDATE).alias("gaps"),
    )

    def build_candidate_structs(gaps: Column) -> Column:
        return transform(
            "values",
            lambda value, i: struct(
                i.alias("number"),
                value.alias("value"),
                (F.length(gaps[i]) + F.length(value)).alias("advance"),
                right(gaps[i], lit(_CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    candidates_df = matches_df.select(
        "row", "path", inline(let(col("gaps"), build_candidate_structs))
    ).distinct()
    end = F.sum("advance").over(Window.partitionBy("row", "path").orderBy("number"))
    return candidates_df.select(
        "row.doc_id",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        "value",
        "before",
        "after",
        "path",
    )


def fit(
    findings: DataFrame,
    n_trees: int = 20,
    max_depth: int = 7,
    max_findings: int = 20_000,
    seed: int = 42,
) -> ForestModel:
    """Train on rows of ``value``, ``before``, ``after``, ``path`` and the label ``is_secret``.

    Rows with a null label or value are ignored, and a null context or path is treated as empty. At
    most ``max_findings`` distinct rows are sampled by hash. With no training rows, the model
    classifies every candidate as a secret.
    """
    columns = ["value", "before", "after", "path", col("is_secret").cast("double")]
    labelled_df = (
        findings.select(*columns).dropna(subset=["value", "is_secret"]).distinct()
    )
    # Prefilter so that only about twice the sample size reaches the task that applies the limit.
    sample_key = uniform_hash(lit(seed), *labelled_df.columns)
    prefiltered_df = labelled_df.filter(
        sample_key * labelled_df.count() < 2 * max_findings + 100
    )
    sample_df = prefiltered_df.orderBy(sample_key).limit(max_findings)
    features_df = sample_df.withColumns(features := _build_feature_columns())
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(features_df)
    train_df = train_df.select("features", "is_secret").persist()
    try:
        if train_df.isEmpty():
            return ForestModel(("1D",))
        # With 0/1 labels, variance splits match Gini splits and the leaves hold probabilities.
        regressor = RandomForestRegressor(
            labelCol="is_secret", numTrees=n_trees, maxDepth=max_depth, seed=seed
        )
        trees = regressor.fit(train_df).trees
    finally:
        train_df.unpersist()
    tree_dumps = [iter(tree.toDebugString.splitlines()[1:]) for tree in trees]
    return ForestModel(
        tuple(_tree_to_sql(lines, list(features)) for lines in tree_dumps)
    )


def classify(
    findings: DataFrame, model: ForestModel, threshold: float = 0.5
) -> DataFrame:
    """Add each candidate's credential ``probability`` and the predicted label ``is_secret``."""
    features = _build_feature_columns()
    scored_df = findings.withColumns(features).withColumn(
        "probability", model.probability()
    )
    return scored_df.withColumn("is_secret", col("probability") >= threshold).drop(
        *features
    )


def scan_credentials(
    docs: DataFrame, model: ForestModel, path: Column | str | None = None
) -> DataFrame:
    """Find and classify all candidates, reporting a redacted ``preview`` instead of the value."""
    return classify(find_candidates(docs, path), model).select(
        "doc_id",
        "start",
        "end",
        concat(left("value", lit(2)), lit("…")).alias("preview"),
        "probability",
        "is_secret",
    )


def _build_feature_columns() -> dict[str, Column]:
    value = coalesce("value", lit(""))
    length = greatest(F.length(value), lit(1))
    codes = transform(split(value, ""), lambda character: F.ascii(character))
    dictionary_pattern = "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def count_small_steps(codes: Column) -> Column:
        return size(
            F.filter(codes, lambda code, i: F.abs(code - get(codes, i - 1)) <= 1)
        )

    def contains_any(text: Column | str, words: list[str]) -> Column:
        return concat_ws(" ", text).rlike(
            rf"(?i)(?<![a-z])(?:{'|'.join(words)})(?![a-z])"
        )

    preceding_words = regexp_extract(
        "before", r"(?:[A-Za-z0-9]++[^A-Za-z0-9]*+){1,2}$", 0
    )
    features = {
        "length": length,
        "class_transitions": regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[\\W_]+"))
        / length,
        "small_steps": let(codes, count_small_steps) / length,
        "distinct_characters": size(array_distinct(codes)),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "punctuation": match_ratio(r"[\W_]"),
        "dictionary_coverage": match_ratio(dictionary_pattern),
        "example_path": contains_any("path", EXAMPLE_WORDS),
        "config_path": contains_any("path", CONFIG_WORDS),
        "after_secret_word": contains_any(preceding_words, SECRET_WORDS),
        "after_harmless_word": contains_any(preceding_words, HARMLESS_WORDS),
        "near_example_word": contains_any(array("before", "after"), EXAMPLE_WORDS),
        "assigned": concat_ws("", "before").rlike("""[:=] ?["']?$"""),
    }
    return {f"_{name}": feature.cast("double") for name, feature in features.items()}


def _tree_to_sql(lines: Iterator[str], feature_names: list[str]) -> str:
    """Convert the next subtree of a tree's ``toDebugString`` output to nested SQL ``IF`` calls."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"IF({feature_names[int(feature_index)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"
