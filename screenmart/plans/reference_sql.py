"""Reference SQL that states what each query returns, for cross-checking in DuckDB.

Each constant is a complete query over the raw tables registered as views
under their own names (``title_basics``, ``title_ratings`` ...).  Ties that
the models leave open are broken exactly as the Spark plans break them:
every non-key column ascending with NULLs last.
"""

from __future__ import annotations

# Staged relations, shared as common table expressions.
_STG_TITLES = """
stg_titles AS (
  SELECT tconst, titleType AS title_type, primaryTitle AS primary_title,
         originalTitle AS original_title, CAST(isAdult AS BIGINT) AS is_adult,
         CAST(startYear AS BIGINT) AS start_year, CAST(endYear AS BIGINT) AS end_year,
         CAST(runtimeMinutes AS BIGINT) AS runtime_minutes, genres,
         'https://www.imdb.com/title/' || tconst AS link
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY tconst
      ORDER BY titleType ASC NULLS LAST, primaryTitle ASC NULLS LAST,
               originalTitle ASC NULLS LAST, isAdult ASC NULLS LAST,
               startYear ASC NULLS LAST, endYear ASC NULLS LAST,
               runtimeMinutes ASC NULLS LAST, genres ASC NULLS LAST) AS rn
    FROM title_basics) t
  WHERE rn = 1 AND titleType IN ('movie', 'tvSeries')
)"""

_STG_RATINGS = """
stg_ratings AS (
  SELECT tconst,
         CAST(CASE WHEN isnan(averageRating) THEN NULL ELSE averageRating END AS DECIMAL(38, 9))
           AS average_rating,
         CAST(numVotes AS BIGINT) AS number_of_votes,
         CAST(CASE WHEN isnan(averageRating) THEN 1 WHEN averageRating >= 8 THEN 5
                   WHEN averageRating >= 6 THEN 4 WHEN averageRating >= 4 THEN 3
                   WHEN averageRating >= 2 THEN 2 ELSE 1 END AS BIGINT) AS rating_level
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY tconst
      ORDER BY numVotes DESC NULLS LAST,
               CASE WHEN isnan(averageRating) THEN NULL ELSE averageRating END DESC NULLS LAST,
               averageRating ASC NULLS LAST) AS rn
    FROM title_ratings) r
  WHERE rn = 1
)"""

_STG_ACTORS = """
stg_actors AS (
  SELECT nconst, primaryName AS act_name, CAST(birthYear AS BIGINT) AS birth_year,
         CAST(deathYear AS BIGINT) AS death_year, primaryProfession AS primary_profession,
         knownForTitles AS known_for_titles
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY nconst
      ORDER BY primaryName ASC NULLS LAST, birthYear ASC NULLS LAST, deathYear ASC NULLS LAST,
               primaryProfession ASC NULLS LAST, knownForTitles ASC NULLS LAST) AS rn
    FROM name_basics
    WHERE contains(primaryProfession, 'act')) n
  WHERE rn = 1
)"""

_STG_CAST = """
stg_cast AS (
  SELECT tconst, CAST(ordering AS BIGINT) AS ordering, nconst, category, characters
  FROM title_principals
  WHERE starts_with(category, 'act')
)"""

_FACT_MOVIES = """
fact_movies AS (
  SELECT t.tconst, t.title_type, t.primary_title, t.original_title, t.is_adult, t.start_year,
         t.end_year, t.runtime_minutes, t.genres, r.average_rating, r.number_of_votes,
         r.rating_level, t.link
  FROM stg_titles t JOIN stg_ratings r ON t.tconst = r.tconst
)"""

_FACT_GENRES = """
fact_genres AS (
  SELECT tconst, genres, genres_name, count(*) AS numb
  FROM (SELECT tconst, genres, unnest(string_split(genres, ',')) AS genres_name FROM fact_movies) g
  GROUP BY tconst, genres, genres_name
)"""

_FACTS = ",".join([_STG_TITLES, _STG_RATINGS, _FACT_MOVIES])
_GENRES = ",".join([_STG_TITLES, _STG_RATINGS, _FACT_MOVIES, _FACT_GENRES])


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


STG_ACTORS = _with(_STG_ACTORS, "SELECT * FROM stg_actors")
STG_TITLES = _with(_STG_TITLES, "SELECT * FROM stg_titles")
STG_CAST = _with(_STG_CAST, "SELECT * FROM stg_cast")
STG_RATINGS = _with(_STG_RATINGS, "SELECT * FROM stg_ratings")
FACT_MOVIES = _with(_FACTS, "SELECT * FROM fact_movies")
FACT_GENRES = _with(_GENRES, "SELECT * FROM fact_genres")

ACTOR_PROFESSIONS = _with(
    _STG_ACTORS,
    "SELECT *, unnest(string_split(primary_profession, ',')) AS profession FROM stg_actors",
)

MOST_POPULAR = _with(_FACTS, """
SELECT tconst, primary_title, number_of_votes,
       CAST(row_number() OVER (ORDER BY number_of_votes DESC NULLS LAST, tconst) AS INTEGER) AS rank
FROM fact_movies WHERE title_type = 'movie'
ORDER BY number_of_votes DESC NULLS LAST, tconst LIMIT 10""")

MOST_POPULAR_SERIES = _with(_FACTS, """
SELECT tconst, primary_title, start_year, end_year, number_of_votes,
       CAST(row_number() OVER (ORDER BY number_of_votes DESC NULLS LAST, tconst) AS INTEGER) AS rank
FROM fact_movies WHERE title_type = 'tvSeries'
ORDER BY number_of_votes DESC NULLS LAST, tconst LIMIT 10""")

TITLES_PER_YEAR = _with(_FACTS, """
SELECT start_year, count(*) AS n_titles FROM fact_movies
WHERE title_type = 'movie' AND start_year BETWEEN 1923 AND 2026
GROUP BY start_year""")

TOP_RATED_IN_YEAR = _with(_FACTS, """
SELECT tconst, primary_title, average_rating, number_of_votes,
       CAST(row_number() OVER (ORDER BY average_rating DESC, number_of_votes DESC NULLS LAST, tconst)
            AS INTEGER) AS rank
FROM fact_movies
WHERE title_type = 'movie' AND start_year = 2026 AND average_rating IS NOT NULL
ORDER BY rank LIMIT 10""")

TOP_RATED_PER_YEAR = _with(_FACTS, """
SELECT * FROM (
  SELECT start_year,
         CAST(row_number() OVER (PARTITION BY start_year
              ORDER BY average_rating DESC, number_of_votes DESC NULLS LAST, tconst) AS INTEGER) AS rank,
         tconst, primary_title, average_rating, number_of_votes
  FROM fact_movies
  WHERE title_type = 'movie' AND start_year BETWEEN 1923 AND 2026 AND average_rating IS NOT NULL)
WHERE rank <= 10""")

TOP_RATED_PER_GENRE = _with(_GENRES, """
SELECT * FROM (
  SELECT genres_name,
         CAST(row_number() OVER (PARTITION BY genres_name
              ORDER BY average_rating DESC, number_of_votes DESC NULLS LAST, tconst) AS INTEGER) AS rank,
         tconst, average_rating, number_of_votes
  FROM (SELECT DISTINCT g.genres_name, m.tconst, m.average_rating, m.number_of_votes
        FROM fact_genres g JOIN fact_movies m ON g.tconst = m.tconst
        WHERE m.title_type = 'movie' AND m.average_rating IS NOT NULL))
WHERE rank <= 5""")

DECADE_SUMMARY = _with(_FACTS, """
SELECT CAST(floor(start_year / 10) * 10 AS BIGINT) AS decade, count(*) AS n_titles,
       count(average_rating) AS n_rated, avg(CAST(average_rating AS DOUBLE)) AS mean_rating,
       CAST(sum(number_of_votes) AS BIGINT) AS total_votes,
       count(*) FILTER (WHERE is_adult = 1) AS n_adult
FROM fact_movies WHERE title_type = 'movie' AND start_year IS NOT NULL
GROUP BY 1""")

LIMIT_BY_KEY = _with(_STG_ACTORS, "SELECT * FROM stg_actors ORDER BY nconst NULLS FIRST LIMIT 100000")

TOP_K_VOTES = _with(_STG_RATINGS, """
SELECT *, CAST(row_number() OVER (ORDER BY number_of_votes DESC NULLS LAST, tconst ASC NULLS LAST)
               AS INTEGER) AS rank
FROM stg_ratings ORDER BY rank LIMIT 1000""")

SORT_LEVEL_VOTES = _with(_FACTS, """
SELECT tconst, rating_level, number_of_votes,
       row_number() OVER (ORDER BY rating_level DESC, number_of_votes DESC NULLS LAST, tconst)
         AS position
FROM fact_movies""")


_FILM_GENRES = """
film_genres AS (
  SELECT DISTINCT m.tconst, m.start_year, m.average_rating, m.number_of_votes, g.genres_name
  FROM fact_genres g JOIN fact_movies m ON g.tconst = m.tconst
  WHERE m.title_type = 'movie'
)"""

_WITH_FILM_GENRES = ",".join([_STG_TITLES, _STG_RATINGS, _FACT_MOVIES, _FACT_GENRES, _FILM_GENRES])

MOVIES_PER_GENRE = _with(_WITH_FILM_GENRES, """
SELECT genres_name, count(DISTINCT tconst) AS n_titles FROM film_genres GROUP BY genres_name""")

GENRE_YEAR_COUNTS = _with(_WITH_FILM_GENRES, """
SELECT start_year, genres_name, count(DISTINCT tconst) AS n_titles
FROM film_genres WHERE start_year IS NOT NULL GROUP BY start_year, genres_name""")

RATING_BY_GENRE = _with(_WITH_FILM_GENRES, """
SELECT genres_name, count(DISTINCT tconst) AS n_titles, count(average_rating) AS n_rated,
       avg(CAST(average_rating AS DOUBLE)) AS mean_rating,
       CAST(coalesce(sum(number_of_votes), 0) AS BIGINT) AS total_votes
FROM film_genres GROUP BY genres_name""")

RATING_LEVEL_DISTRIBUTION = _with(_FACTS, """
SELECT title_type, rating_level, count(*) AS n_titles,
       CAST(coalesce(sum(number_of_votes), 0) AS BIGINT) AS total_votes
FROM fact_movies GROUP BY title_type, rating_level""")

SERIES_EPISODE_COUNTS = """
SELECT parentTconst, count(DISTINCT tconst) AS n_episodes, count(DISTINCT seasonNumber) AS n_seasons,
       max(seasonNumber) AS max_season, max(episodeNumber) AS max_episode
FROM title_episode WHERE parentTconst IS NOT NULL AND tconst IS NOT NULL
GROUP BY parentTconst"""

SERIES_RATING_VS_EPISODES = _with(_FACTS, """
SELECT s.tconst, s.average_rating AS series_rating, count(*) AS n_rated_episodes,
       avg(CAST(r.average_rating AS DOUBLE)) AS episode_mean,
       CAST(sum(r.number_of_votes) AS BIGINT) AS episode_votes
FROM fact_movies s
JOIN (SELECT DISTINCT parentTconst, tconst FROM title_episode
      WHERE parentTconst IS NOT NULL AND tconst IS NOT NULL) e ON e.parentTconst = s.tconst
JOIN stg_ratings r ON r.tconst = e.tconst AND r.average_rating IS NOT NULL
WHERE s.title_type = 'tvSeries'
GROUP BY s.tconst, s.average_rating""")

_CREW_CREDITS = r"""
crew_credits AS (
  SELECT DISTINCT tconst, role, nconst FROM (
    SELECT tconst, 'director' AS role, unnest(string_split(directors, ',')) AS nconst
    FROM title_crew WHERE tconst IS NOT NULL
    UNION ALL
    SELECT tconst, 'writer' AS role, unnest(string_split(writers, ',')) AS nconst
    FROM title_crew WHERE tconst IS NOT NULL) c
  WHERE nconst <> '\N' AND nconst <> ''
)"""

CREW_CREDITS_LONG = _with(_CREW_CREDITS, "SELECT tconst, role, nconst FROM crew_credits")

DIRECTOR_FILMOGRAPHY = _with(",".join([_FACTS, _CREW_CREDITS]), """
SELECT c.nconst, count(DISTINCT c.tconst) AS n_movies,
       avg(CAST(m.average_rating AS DOUBLE)) AS mean_rating,
       CAST(sum(m.number_of_votes) AS BIGINT) AS total_votes,
       min(m.start_year) AS first_year, max(m.start_year) AS last_year
FROM crew_credits c JOIN fact_movies m ON c.tconst = m.tconst
WHERE c.role = 'director' AND m.title_type = 'movie'
GROUP BY c.nconst""")

WRITER_CREDIT_COUNTS = _with(_CREW_CREDITS, """
SELECT c.nconst, count(DISTINCT c.tconst) AS n_titles,
       c.nconst IN (SELECT nconst FROM name_basics WHERE nconst IS NOT NULL) AS has_person
FROM crew_credits c WHERE c.role = 'writer'
GROUP BY c.nconst""")

ACTOR_TITLE_COUNTS = _with(",".join([_FACTS, _STG_CAST]), """
SELECT c.nconst, count(DISTINCT c.tconst) AS n_titles,
       count(DISTINCT CASE WHEN m.tconst IS NOT NULL THEN c.tconst END) AS n_released,
       count(*) AS n_credits
FROM stg_cast c LEFT JOIN fact_movies m ON c.tconst = m.tconst
WHERE c.nconst IS NOT NULL AND c.tconst IS NOT NULL
GROUP BY c.nconst""")

TOP_ACTORS_BY_VOTES = _with(",".join([_FACTS, _STG_CAST]), """
SELECT nconst, n_movies, total_votes,
       CAST(row_number() OVER (ORDER BY total_votes DESC, nconst) AS INTEGER) AS rank
FROM (
  SELECT p.nconst, count(*) AS n_movies,
         CAST(coalesce(sum(m.number_of_votes), 0) AS BIGINT) AS total_votes
  FROM (SELECT DISTINCT nconst, tconst FROM stg_cast WHERE nconst IS NOT NULL) p
  JOIN fact_movies m ON p.tconst = m.tconst
  WHERE m.title_type = 'movie'
  GROUP BY p.nconst)
ORDER BY rank LIMIT 100""")

CAST_WITH_NAMES = _with(",".join([_FACTS, _STG_CAST, _STG_ACTORS]), """
SELECT c.tconst, c.ordering, c.nconst, c.category, c.characters, m.primary_title, m.title_type,
       a.act_name
FROM stg_cast c JOIN fact_movies m ON c.tconst = m.tconst
LEFT JOIN stg_actors a ON c.nconst = a.nconst""")

RATING_HISTORY = """
SELECT tconst, count(*) AS n_rows, count(DISTINCT row(averageRating, numVotes)) AS n_versions,
       CAST(min(numVotes) AS BIGINT) AS min_votes, CAST(max(numVotes) AS BIGINT) AS max_votes
FROM title_ratings WHERE tconst IS NOT NULL
GROUP BY tconst HAVING count(DISTINCT row(averageRating, numVotes)) >= 2"""

AKAS_PER_REGION = r"""
SELECT region, count(DISTINCT titleId) AS n_titles, count(DISTINCT row(titleId, ordering)) AS n_akas,
       count(DISTINCT title) AS n_texts
FROM title_akas WHERE titleId IS NOT NULL AND region IS NOT NULL AND region <> '\N'
GROUP BY region"""

PEOPLE_PER_PROFESSION = r"""
SELECT profession, count(DISTINCT nconst) AS n_people FROM (
  SELECT nconst, unnest(string_split(primaryProfession, ',')) AS profession
  FROM name_basics WHERE nconst IS NOT NULL) p
WHERE profession <> '\N' AND profession <> ''
GROUP BY profession"""

RUNTIME_BY_TYPE = """
SELECT titleType, count(DISTINCT tconst) AS n_titles,
       count(DISTINCT CASE WHEN runtimeMinutes IS NOT NULL THEN tconst END) AS n_with_runtime,
       min(runtimeMinutes) AS min_runtime, max(runtimeMinutes) AS max_runtime,
       avg(runtimeMinutes) AS mean_runtime
FROM (SELECT DISTINCT * FROM title_basics WHERE tconst IS NOT NULL) t
GROUP BY titleType"""

CHECK_NOT_NULL = _with(",".join([_STG_ACTORS, _STG_TITLES]), """
SELECT column_name, failures, CASE WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status FROM (
  SELECT 'stg_actors.nconst' AS column_name, count(*) FILTER (WHERE nconst IS NULL) AS failures
  FROM stg_actors
  UNION ALL
  SELECT 'stg_actors.act_name', count(*) FILTER (WHERE act_name IS NULL) FROM stg_actors
  UNION ALL
  SELECT 'stg_titles.tconst', count(*) FILTER (WHERE tconst IS NULL) FROM stg_titles)""")

_TABLE_NAMES = ("name_basics", "title_akas", "title_basics", "title_crew", "title_episode",
                "title_principals", "title_ratings")

TABLE_PROFILE = """
SELECT c.table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS position,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint' END AS data_type,
       n.row_count,
       CAST(count(*) OVER (PARTITION BY c.table_name) AS INTEGER) AS column_count
FROM information_schema.columns c
JOIN (""" + "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _TABLE_NAMES
) + """) n ON n.table_name = c.table_name"""

_KEYS = {
    "name_basics": ["nconst"], "title_akas": ["titleId", "ordering"], "title_basics": ["tconst"],
    "title_crew": ["tconst"], "title_episode": ["tconst"],
    "title_principals": ["tconst", "ordering"], "title_ratings": ["tconst"],
}


def _repeat_profile_sql(table: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""SELECT '{table}' AS table_name,
       (SELECT count(*) FROM {table}) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {key_list} FROM {table} WHERE {not_null})) AS n_keys,
       (SELECT count(*) FROM (SELECT {key_list} FROM (SELECT DISTINCT * FROM {table} WHERE {not_null})
                              GROUP BY {key_list} HAVING count(*) >= 2)) AS n_conflicting_keys,
       (SELECT count(*) FROM {table} WHERE {any_null}) AS n_null_keys"""


SNAPSHOT_REPEAT_PROFILE = "\nUNION ALL\n".join(_repeat_profile_sql(t, k) for t, k in _KEYS.items())

KNOWN_FOR_RESOLVED = r"""
SELECT p.nconst, p.tconst,
       p.tconst IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL) AS title_exists
FROM (SELECT DISTINCT nconst, tconst FROM (
        SELECT nconst, unnest(string_split(knownForTitles, ',')) AS tconst
        FROM name_basics WHERE nconst IS NOT NULL) k
      WHERE tconst <> '\N' AND tconst <> '') p"""

EPISODES_WITHOUT_SERIES = """
SELECT e.tconst, e.parentTconst,
       CASE WHEN p.parentTconst IS NULL THEN 'missing' ELSE 'not_series' END AS reason
FROM (SELECT DISTINCT tconst, parentTconst FROM title_episode
      WHERE tconst IS NOT NULL AND parentTconst IS NOT NULL) e
LEFT JOIN (SELECT tconst AS parentTconst,
                  bool_or(coalesce(titleType IN ('tvSeries', 'tvMiniSeries'), false)) AS is_series
           FROM title_basics WHERE tconst IS NOT NULL GROUP BY tconst) p
  ON e.parentTconst = p.parentTconst
WHERE p.parentTconst IS NULL OR NOT p.is_series"""

_REFS = (
    ("title_ratings.tconst", "title_ratings", "tconst", "title", False),
    ("title_principals.tconst", "title_principals", "tconst", "title", False),
    ("title_principals.nconst", "title_principals", "nconst", "person", False),
    ("title_akas.titleId", "title_akas", "titleId", "title", False),
    ("title_episode.tconst", "title_episode", "tconst", "title", False),
    ("title_episode.parentTconst", "title_episode", "parentTconst", "title", False),
    ("title_crew.tconst", "title_crew", "tconst", "title", False),
    ("title_crew.directors", "title_crew", "directors", "person", True),
    ("title_crew.writers", "title_crew", "writers", "person", True),
)


def _ref_sql(reference: str, table: str, column: str, kind: str, is_list: bool) -> str:
    value = f"unnest(string_split({column}, ','))" if is_list else column
    return (f"SELECT '{reference}' AS reference, '{kind}' AS kind, v AS value FROM "
            f"(SELECT {value} AS v FROM {table}) WHERE v IS NOT NULL AND v <> '\\N' AND v <> ''")


ORPHAN_REFERENCES = """
WITH refs AS (""" + "\n  UNION ALL ".join(_ref_sql(*r) for r in _REFS) + """),
known AS (
  SELECT DISTINCT 'title' AS kind, tconst AS value FROM title_basics WHERE tconst IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'person', nconst FROM name_basics WHERE nconst IS NOT NULL)
SELECT n.reference, count(r.value) AS n_refs,
       count(r.value) FILTER (WHERE k.value IS NULL) AS n_orphans,
       count(DISTINCT CASE WHEN k.value IS NULL THEN r.value END) AS n_orphan_keys
FROM (VALUES """ + ", ".join(f"('{r[0]}')" for r in _REFS) + """) AS n(reference)
LEFT JOIN refs r ON r.reference = n.reference
LEFT JOIN known k ON r.kind = k.kind AND r.value = k.value
GROUP BY n.reference"""


_EXPECTED_FIELDS = {"name.basics": 6, "title.akas": 8, "title.basics": 9, "title.crew": 3,
                    "title.episode": 4, "title.principals": 6, "title.ratings": 3}
_INT_COLUMNS = ("name.basics|birthYear", "name.basics|deathYear", "title.akas|ordering",
                "title.akas|isOriginalTitle", "title.basics|isAdult", "title.basics|startYear",
                "title.basics|endYear", "title.basics|runtimeMinutes", "title.episode|seasonNumber",
                "title.episode|episodeNumber", "title.principals|ordering", "title.ratings|numVotes")
_DOUBLE_COLUMNS = ("title.ratings|averageRating",)


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


VALIDATE_DUMP_LINES = """
WITH lines AS (
  SELECT dataset, shard, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM dump_lines),
headers AS (SELECT dataset, shard, string_split(text, chr(9)) AS names FROM lines WHERE line_no = 0),
data AS (
  SELECT l.dataset, l.shard, l.line_no, l.text, string_split(l.text, chr(9)) AS fields, h.names,
         CASE l.dataset """ + " ".join(f"WHEN '{d}' THEN {n}" for d, n in _EXPECTED_FIELDS.items()) + """
         END AS expected
  FROM lines l LEFT JOIN headers h ON l.dataset = h.dataset AND l.shard = h.shard
  WHERE l.line_no > 0)
SELECT dataset, shard, line_no,
  CASE WHEN text = '' THEN 'blank'
       WHEN len(list_filter(fields, lambda f: starts_with(f, '"')
                            AND NOT (length(f) >= 2 AND suffix(f, '"')))) > 0 THEN 'open_quote'
       WHEN len(fields) < expected THEN 'short'
       WHEN len(fields) > expected THEN 'long'
       WHEN fields[1] = '' THEN 'empty_key'
       WHEN len(list_filter(range(1, len(fields) + 1), lambda i:
              fields[i] <> '\\N' AND (
                (dataset || '|' || names[i] IN """ + _in(_INT_COLUMNS) + """
                 AND NOT (regexp_full_match(fields[i], '-?[0-9]+')
                          AND try_cast(fields[i] AS INTEGER) IS NOT NULL))
                OR (dataset || '|' || names[i] IN """ + _in(_DOUBLE_COLUMNS) + """
                    AND NOT regexp_full_match(fields[i], '-?[0-9]+(\\.[0-9]+)?'))))) > 0
         THEN 'bad_number'
       ELSE 'ok' END AS status
FROM data"""


DASHBOARD_EXTRACT = _with(_FACTS, """
SELECT 'most_popular' AS chart, CAST(rank AS BIGINT) AS position, tconst AS item,
       primary_title AS label, CAST(number_of_votes AS DOUBLE) AS value
FROM (SELECT *, row_number() OVER (ORDER BY number_of_votes DESC NULLS LAST, tconst) AS rank
      FROM fact_movies WHERE title_type = 'movie') WHERE rank <= 10
UNION ALL
SELECT 'titles_per_year', start_year, CAST(start_year AS VARCHAR), CAST(start_year AS VARCHAR),
       CAST(count(*) AS DOUBLE)
FROM fact_movies WHERE title_type = 'movie' AND start_year BETWEEN 1923 AND 2026 GROUP BY start_year
UNION ALL
SELECT 'top_rated_in_year', CAST(rank AS BIGINT), tconst, primary_title, CAST(average_rating AS DOUBLE)
FROM (SELECT *, row_number() OVER (ORDER BY average_rating DESC, number_of_votes DESC NULLS LAST, tconst)
                AS rank
      FROM fact_movies WHERE title_type = 'movie' AND start_year = 2026 AND average_rating IS NOT NULL)
WHERE rank <= 10""")


# Single operators over the raw tables.
PROJECT_RENAME = """
SELECT nconst, primaryName AS act_name, birthYear AS birth_year, deathYear AS death_year,
       primaryProfession AS primary_profession, knownForTitles AS known_for_titles
FROM name_basics"""

FILTER_IN = "SELECT * FROM title_basics WHERE titleType IN ('movie', 'tvSeries')"
FILTER_CONTAINS = "SELECT * FROM name_basics WHERE contains(primaryProfession, 'act')"
FILTER_PREFIX = "SELECT * FROM title_principals WHERE starts_with(category, 'act')"

JOIN_INNER = _with(_FACTS, """
SELECT tconst, title_type, primary_title, average_rating, number_of_votes FROM fact_movies""")

JOIN_UNNEST = _with(_STG_TITLES, """
SELECT tconst, genres, unnest(string_split(genres, ',')) AS genre FROM stg_titles""")

JOIN_SELF = _with(_FACTS, """
SELECT m.*, g.genres_name
FROM fact_movies m
JOIN (SELECT tconst, unnest(string_split(genres, ',')) AS genres_name FROM fact_movies) g
  ON m.tconst = g.tconst""")

GROUP_COUNT = """
SELECT titleType, isAdult, startYear, count(*) AS n_rows FROM title_basics GROUP BY 1, 2, 3"""

DEDUP_BEST = """
SELECT tconst, averageRating, numVotes FROM (
  SELECT *, row_number() OVER (
    PARTITION BY tconst
    ORDER BY numVotes DESC NULLS LAST,
             CASE WHEN isnan(averageRating) THEN NULL ELSE averageRating END DESC NULLS LAST,
             averageRating ASC NULLS LAST) AS rn
  FROM title_ratings) WHERE rn = 1"""

DEDUP_THEN_FILTER = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY tconst
    ORDER BY titleType ASC NULLS LAST, primaryTitle ASC NULLS LAST, originalTitle ASC NULLS LAST,
             isAdult ASC NULLS LAST, startYear ASC NULLS LAST, endYear ASC NULLS LAST,
             runtimeMinutes ASC NULLS LAST, genres ASC NULLS LAST) AS rn
  FROM title_basics)
WHERE rn = 1 AND titleType IN ('movie', 'tvSeries')"""

FILTER_THEN_DEDUP = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY nconst
    ORDER BY primaryName ASC NULLS LAST, birthYear ASC NULLS LAST, deathYear ASC NULLS LAST,
             primaryProfession ASC NULLS LAST, knownForTitles ASC NULLS LAST) AS rn
  FROM name_basics WHERE contains(primaryProfession, 'act'))
WHERE rn = 1"""

SORT_BY_KEY = "SELECT * FROM name_basics ORDER BY nconst NULLS FIRST"

CAST_INTEGER = """
SELECT tconst, CAST(isAdult AS BIGINT) AS isAdult, CAST(startYear AS BIGINT) AS startYear,
       CAST(endYear AS BIGINT) AS endYear, CAST(runtimeMinutes AS BIGINT) AS runtimeMinutes
FROM title_basics"""

CAST_NUMERIC = """
SELECT tconst,
       CAST(CASE WHEN isnan(averageRating) THEN NULL ELSE averageRating END AS DECIMAL(38, 9))
         AS average_rating
FROM title_ratings"""

CONCAT_LINK = "SELECT tconst, 'https://www.imdb.com/title/' || tconst AS link FROM title_basics"

SPLIT_LIST = """
SELECT nconst, primaryProfession, string_split(primaryProfession, ',') AS professions FROM name_basics"""

RATING_LEVEL = """
SELECT tconst, averageRating,
       CAST(CASE WHEN isnan(averageRating) THEN 1 WHEN averageRating >= 8 THEN 5
                 WHEN averageRating >= 6 THEN 4 WHEN averageRating >= 4 THEN 3
                 WHEN averageRating >= 2 THEN 2 ELSE 1 END AS BIGINT) AS rating_level
FROM title_ratings"""

WRITE_PARQUET_OVERWRITE = "SELECT * FROM title_crew"
LAND_RAW = "SELECT * FROM name_basics UNION ALL SELECT * FROM name_basics"
EXTERNAL_TABLE = "SELECT * FROM title_ratings"
SCAN_TABLE = STG_TITLES
MATERIALIZE_VIEW = STG_RATINGS
MATERIALIZE_TABLE = STG_RATINGS


ACTOR_CAREER_SPAN = _with(",".join([_FACTS, _STG_CAST]), """
SELECT p.nconst, count(*) AS n_movies, min(m.start_year) AS first_year, max(m.start_year) AS last_year,
       max(m.start_year) - min(m.start_year) AS career_years
FROM (SELECT DISTINCT nconst, tconst FROM stg_cast WHERE nconst IS NOT NULL AND tconst IS NOT NULL) p
JOIN fact_movies m ON p.tconst = m.tconst
WHERE m.title_type = 'movie' AND m.start_year IS NOT NULL
GROUP BY p.nconst""")

REGION_RATINGS = _with(_FACTS, r"""
SELECT a.region, count(*) AS n_films, count(m.average_rating) AS n_rated,
       avg(CAST(m.average_rating AS DOUBLE)) AS mean_rating,
       CAST(coalesce(sum(m.number_of_votes), 0) AS BIGINT) AS total_votes
FROM (SELECT DISTINCT titleId, region FROM title_akas
      WHERE titleId IS NOT NULL AND region IS NOT NULL AND region <> '\N') a
JOIN fact_movies m ON a.titleId = m.tconst
WHERE m.title_type = 'movie'
GROUP BY a.region""")

_TABLE_COLUMNS = {
    "name_basics": ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles"],
    "title_akas": ["titleId", "ordering", "title", "region", "language", "types", "attributes",
                   "isOriginalTitle"],
    "title_basics": ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                     "endYear", "runtimeMinutes", "genres"],
    "title_crew": ["tconst", "directors", "writers"],
    "title_episode": ["tconst", "parentTconst", "seasonNumber", "episodeNumber"],
    "title_principals": ["tconst", "ordering", "nconst", "category", "job", "characters"],
    "title_ratings": ["tconst", "averageRating", "numVotes"],
}


def _drift_sql(table: str, keys: list[str]) -> str:
    columns = [c for c in _TABLE_COLUMNS[table] if c not in keys]
    flags = ",\n         ".join(
        f"count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) AS {c}" for c in columns
    )
    per_key = (f"SELECT {flags}\n  FROM {table} WHERE "
               + " AND ".join(f"{k} IS NOT NULL" for k in keys) + f" GROUP BY {', '.join(keys)}")
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_keys, "
        f"count(*) FILTER (WHERE {c}) AS n_changed_keys FROM ({per_key})"
        for c in columns
    )


SNAPSHOT_COLUMN_DRIFT = "\nUNION ALL\n".join(_drift_sql(t, k) for t, k in _KEYS.items())


SEASON_RATINGS = _with(_FACTS, """
SELECT e.parentTconst AS tconst, e.seasonNumber, count(*) AS n_episodes, count(r.average_rating) AS n_rated,
       avg(CAST(r.average_rating AS DOUBLE)) AS mean_rating,
       CAST(coalesce(sum(r.number_of_votes), 0) AS BIGINT) AS total_votes
FROM (SELECT DISTINCT parentTconst, seasonNumber, tconst FROM title_episode
      WHERE parentTconst IS NOT NULL AND tconst IS NOT NULL AND seasonNumber IS NOT NULL) e
JOIN fact_movies s ON s.tconst = e.parentTconst AND s.title_type = 'tvSeries'
LEFT JOIN stg_ratings r ON r.tconst = e.tconst
GROUP BY e.parentTconst, e.seasonNumber""")


# Lake and pipeline steps of the library, stated by what they leave behind.
REPARTITION_WRITE = "SELECT * FROM title_akas"

PUBLISH_RAW_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}_data' AS table_name, count(*) AS n_rows, "
    f"CAST({len(c)} AS INTEGER) AS n_columns FROM {t}"
    for t, c in _TABLE_COLUMNS.items()
)

_MODEL_COUNTS = ",".join([_STG_ACTORS, _STG_TITLES, _STG_CAST, _STG_RATINGS, _FACT_MOVIES, _FACT_GENRES])

TRANSFORM_MODELS = _with(_MODEL_COUNTS, """
SELECT 'stg_actors' AS model, 'view' AS kind, count(*) AS n_rows FROM stg_actors
UNION ALL SELECT 'stg_titles', 'view', count(*) FROM stg_titles
UNION ALL SELECT 'stg_cast', 'view', count(*) FROM stg_cast
UNION ALL SELECT 'stg_ratings', 'view', count(*) FROM stg_ratings
UNION ALL SELECT 'fact_movies', 'table', count(*) FROM fact_movies
UNION ALL SELECT 'fact_genres', 'table', count(*) FROM fact_genres""")


def all_reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over the raw tables."""
    return {
        name.lower(): sql
        for name, sql in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(sql, str)
        and name not in ("SERIES_TYPES",)
    }
