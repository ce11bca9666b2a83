"""Queries about artist aliases."""

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs.maintenance import publish_canonical_plays
from earshot.operators import alias_graph, aliases, spelling
from earshot.queries import inputs
from earshot.queries.inputs import (
    ALIAS_MAP_CTE,
    CANONICAL_PLAYS_CTE,
    COMPLETE_PLAYS_CTE,
)
from earshot.schema import PLAY_COLUMNS
from earshot.sources.stored import read_table


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from each misspelt artist's id to its canonical id."""
    return aliases.resolve(read_table(spark, data_dir, "artist_aliases"))


RESOLVE_ALIASES_SQL = f"WITH {ALIAS_MAP_CTE} SELECT * FROM alias_map"


def canonical_plays(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the alias map once to all complete plays, then publish and return the result."""
    plays, alias_records = (
        read_table(spark, data_dir, name) for name in ("plays", "artist_aliases")
    )
    table = inputs.output_table(spark, folder, "canonical_plays")
    return publish_canonical_plays(plays, alias_records, table).select(*PLAY_COLUMNS)


CANONICAL_PLAYS_SQL = (
    f"WITH {CANONICAL_PLAYS_CTE} SELECT user_id, artist_id, play_count FROM canonical"
)


def alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which aliases conflict, loop, stop short or point at an unknown artist."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("artist_aliases", "artists", "plays")
    )
    return aliases.audit_aliases(*tables)


ALIAS_AUDIT_SQL = f"""
WITH {ALIAS_MAP_CTE}, {COMPLETE_PLAYS_CTE},
stated AS (
    SELECT bad_id, count(*) AS n_statements,
           count(DISTINCT good_id) FILTER (good_id <> bad_id) AS n_targets
    FROM artist_aliases WHERE bad_id IS NOT NULL GROUP BY bad_id)
SELECT s.*, m.canonical_id,
       CASE WHEN n_targets = 0 THEN 'ignored'
            WHEN m.canonical_id = s.bad_id THEN 'loop'
            WHEN m.canonical_id IN (SELECT bad_id FROM alias_map) THEN 'unfinished'
            WHEN m.canonical_id NOT IN (SELECT artist_id FROM artists) THEN 'unknown_target'
            ELSE 'ok' END AS status,
       (SELECT count(*) FROM complete WHERE artist_id = s.bad_id) AS n_play_rows
FROM stated s LEFT JOIN alias_map m ON m.bad_id = s.bad_id
"""


def alias_merge_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays and listeners that each canonical artist gains by merging its aliases."""
    plays = read_table(spark, data_dir, "plays")
    return aliases.compute_merge_impact(plays, inputs.alias_map(spark, data_dir))


ALIAS_MERGE_IMPACT_SQL = f"""
WITH {CANONICAL_PLAYS_CTE},
listeners AS (
    SELECT artist_id, user_id, bool_or(tagged_id = artist_id) AS has_own,
           count(DISTINCT tagged_id) AS n_ids
    FROM canonical GROUP BY ALL)
SELECT artist_id,
       count(DISTINCT tagged_id) FILTER (tagged_id <> artist_id) AS n_variants,
       coalesce(sum(play_count) FILTER (tagged_id = artist_id), 0)::BIGINT AS own_plays,
       (sum(play_count) FILTER (tagged_id <> artist_id))::BIGINT AS gained_plays,
       count(DISTINCT user_id) FILTER (NOT has_own) AS n_new_listeners,
       count(DISTINCT user_id) FILTER (n_ids > 1) AS n_split_listeners
FROM canonical JOIN listeners USING (artist_id, user_id)
GROUP BY artist_id HAVING n_variants > 0
"""


def alias_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve alias chains of any length to their root and flag those that reach a cycle."""
    return alias_graph.transitive_closure(read_table(spark, data_dir, "artist_aliases"))


ALIAS_CLOSURE_SQL = f"""
WITH RECURSIVE {ALIAS_MAP_CTE},
reach(bad_id, id) AS (
    SELECT bad_id, good_id FROM alias_map_direct
    UNION
    SELECT r.bad_id, d.good_id FROM reach r JOIN alias_map_direct d ON d.bad_id = r.id),
walks AS (
    SELECT bad_id, count(*)::INT AS n_reached,
           min(id) FILTER (id NOT IN (SELECT bad_id FROM alias_map_direct)) AS last_id,
           min(id) FILTER (id IN (SELECT id FROM reach WHERE id = bad_id)) AS cycle_id
    FROM reach GROUP BY bad_id)
SELECT bad_id, coalesce(last_id, cycle_id) AS root_id,
       CASE WHEN last_id IS NOT NULL THEN n_reached END AS hops, last_id IS NULL AS is_cyclic
FROM walks
"""


def alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of all alias records and each one's canonical id count."""
    return alias_graph.find_connected_components(
        read_table(spark, data_dir, "artist_aliases")
    )


ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE {ALIAS_MAP_CTE},
links AS (
    SELECT unnest([bad_id, good_id]) AS a, unnest([good_id, bad_id]) AS b
    FROM artist_aliases WHERE bad_id <> good_id),
reach(a, b) AS (
    SELECT a, a FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS artist_id, min(b) AS group_id, count(*) AS group_size,
       count(DISTINCT coalesce(canonical_id, b)) AS n_canonical
FROM reach LEFT JOIN alias_map ON bad_id = b GROUP BY a
"""


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing aliases by matching names to more played artists within edit distance 1."""
    artists = read_table(spark, data_dir, "artists")
    return spelling.suggest_aliases(
        inputs.load_canonical_totals(spark, data_dir), artists
    )


SUGGEST_ALIASES_SQL = rf"""
WITH {CANONICAL_PLAYS_CTE},
standings AS (
    SELECT artist_id, row_number() OVER (ORDER BY sum(play_count) DESC, artist_id) AS place
    FROM canonical GROUP BY artist_id),
spelt AS (
    SELECT DISTINCT artist_id, place,
           trim(regexp_replace(lower(name), '[ \t]+', ' ', 'g'), ' ') AS s
    FROM artists JOIN standings USING (artist_id) WHERE length(s) >= 5),
shortened AS (
    SELECT artist_id, place, i, md5(s[1:i - 1] || s[i + 1:]) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(s))) AS i FROM spelt)),
near(a, b, distance) AS (
    SELECT x.place, y.place, 0 FROM spelt x JOIN spelt y USING (s)
    UNION SELECT x.place, y.place, 1 FROM shortened x JOIN shortened y USING (i, rest)
    UNION SELECT x.place, y.place, 1 FROM shortened x JOIN spelt y ON x.rest = md5(y.s))
SELECT bad.artist_id AS bad_id, good.artist_id AS good_id, distance
FROM near
JOIN standings bad ON bad.place = greatest(a, b) JOIN standings good ON good.place = least(a, b)
WHERE a <> b
QUALIFY row_number() OVER (PARTITION BY bad.artist_id ORDER BY distance, good.place) = 1
"""
