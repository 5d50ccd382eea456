"""DuckDB queries over the input tables that reproduce the corpus jobs expressible in SQL."""

DUPLICATE_GROUPS = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

SIMILARITY_COMPONENTS = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', first, second, third) AS shingle
        FROM (
            SELECT doc_id, unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third,
                   generate_subscripts(words, 1) AS place
            FROM split
        )
        WHERE third IS NOT NULL OR place = 1
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
    ), links AS (
        SELECT one.doc_id, other.doc_id AS partner
        FROM sized one JOIN sized other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
    ), reached(doc_id, member) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member
    )
    SELECT doc_id,
           (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
           min(member) AS component_id,
           (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
    FROM reached
    GROUP BY doc_id"""
