"""Straightforward DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = f"""
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = keep_id AS kept, sha256(folded) AS text_sha256
    FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS folded FROM documents)
    WINDOW equal AS (PARTITION BY folded)"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_sort(list_distinct(
            [array_to_string(words[place:place + 2], ' ') FOR place IN range(1, last_start + 1)])) AS shingles
        FROM (
            SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words,
                greatest(len(words) - 2, least(len(words), 1)) AS last_start
            FROM documents)),
    postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT own.doc_id, other.doc_id AS other_id
        FROM postings own JOIN postings other USING (shingle)
        GROUP BY own.doc_id, own.size, other.doc_id, other.size
        HAVING 100 * count(*) >= 90 * (own.size + other.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS reached_id FROM documents
        UNION SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id)
    SELECT doc_id, len(shingles) AS n_shingles, component_id,
        if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS class_id
    FROM sets JOIN (SELECT doc_id, min(reached_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)"""

REPEATED_PASSAGES = f"""
    WITH words AS (
        SELECT doc_id, unnest(list) AS word, unnest(range(len(list))) AS place, len(list) AS size
        FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN_SQL}) AS list FROM documents)),
    windows AS (
        SELECT *, if(place + 50 <= size, md5(string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)), NULL) AS passage
        FROM words),
    judged AS (
        SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows),
    covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
