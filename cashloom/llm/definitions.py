"""Reference queries in DuckDB SQL that the tests validate results against.

Each query returns only the leading columns of a result that do not depend on a model.
"""

TOP_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, coalesce(list_sum(
        [pair[1] * pair[2] FOR pair IN list_zip(query.vector, other.vector)]), 0)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 10
"""

URL_RULE_MATCHES_SQL = r"""
WITH rules(rule_host, rule_path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
        ('com', '/fr/'), ('com', '/de/')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, (
    SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
    WHERE (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
) AS rule
FROM urls
"""

QUALITY_METRICS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), placed AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT serial, place, list(word) OVER (
        PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed
), repeated AS (
    SELECT serial, place FROM windows
    QUALIFY count(*) OVER (PARTITION BY serial, eight) > 1
), covered AS (
    SELECT serial, count(DISTINCT place + step) AS n_covered
    FROM repeated, range(8) AS steps(step)
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (serial)
"""

EXACT_LICENSE_MENTIONS_SQL = r"""
WITH phrases(phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
        (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
), texts AS (
    SELECT row_number() OVER () AS serial, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), ahead AS (
    SELECT serial, place, list(word) OVER (
        PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS four
    FROM placed
), mentions AS (
    SELECT serial, count(*) AS n_found, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS found_labels
    FROM ahead JOIN phrases ON four[1] = phrase[1] AND four[1:len(phrase)] = phrase
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, coalesce(n_found, 0) AS n_base, first_word, last_word,
    coalesce(found_labels, '') AS base_labels
FROM texts LEFT JOIN mentions USING (serial)
"""
