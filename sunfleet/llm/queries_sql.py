"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

EXACT_GROUPS = r"""
    SELECT doc_id, first(doc_id) OVER by_precedence AS keep_id, count(*) OVER (PARTITION BY squeezed) AS group_size,
           doc_id = keep_id AS kept, sha256(squeezed) AS text_sha256
    FROM (SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS squeezed
          FROM documents)
    WINDOW by_precedence AS (PARTITION BY squeezed ORDER BY length(whole) DESC, doc_id)"""

EMBEDDING_GROUPS = """
    WITH RECURSIVE vectors AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
          AND list_bool_or([x != 0 FOR x IN embedding])),
    links AS (
        SELECT a.vec_id, b.vec_id AS other FROM vectors a JOIN vectors b USING (label)
        WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
    reached AS (
        SELECT vec_id, vec_id AS origin FROM embeddings
        UNION SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other)
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
           min(origin) AS component_id, vec_id = component_id AS kept
    FROM reached GROUP BY vec_id"""

RULE_COUNTS = r"""
    WITH texts AS MATERIALIZED (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (
        SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)"""

INFILLING_EXAMPLES = """
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
               len(units) AS n, [('0x' || substr(sha256('1:' || doc_id), 8 * k + 1, 8))::BIGINT FOR k IN range(4)] AS h
        FROM documents),
    parts AS (
        SELECT doc_id, whole, n, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
               greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
               coalesce(array_to_string(units[1:low], ''), '') AS prefix,
               coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
               coalesce(array_to_string(units[high + 1:n], ''), '') AS suffix,
               CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                    WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn)
    SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
           if(form = 'plain', NULL, length(middle)) AS middle_chars,
           sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                            WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                            ELSE whole END) AS output_sha256,
           sha256(whole) AS restored_sha256
    FROM parts"""

SOURCE_AUDIT = r"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
        FROM documents),
    uses AS MATERIALIZED (
        SELECT row_no, lang, source, unnest(regexp_extract_all(folded, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts),
    kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 3),
    by_lang AS (SELECT lang, term, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q FROM kept),
    sources AS (SELECT DISTINCT lang, source FROM texts),
    counts AS (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL),
    by_source AS MATERIALIZED (
        SELECT lang, source, term, n, q,
               1 + 1000000000 * coalesce(n + 1, 1) // sum(coalesce(n + 1, 1)) OVER (PARTITION BY lang, source) AS p
        FROM sources JOIN by_lang USING (lang) LEFT JOIN counts USING (lang, source, term)),
    sums AS (
        SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
        FROM by_source a JOIN by_source b USING (lang, term) GROUP BY ALL),
    pairs AS (SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang)),
    items AS (
        SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
        FROM pairs LEFT JOIN sums USING (lang, source, item) WHERE source != item
        UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM by_source WHERE n > 0 AND p > q)
    SELECT lang, source, part, item, value::BIGINT AS value,
           row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
    FROM items QUALIFY part = 'pair' OR rank <= 200"""
