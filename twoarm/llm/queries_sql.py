"""DuckDB reference SQL for the ``queries`` expressible with plain joins and string matching."""

URL_VERDICTS = r"""
    WITH rules(domain, folder, verdict) AS (
        VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
               ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'),
               ('net', '/fr/', 'block')),
    urls AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
        FROM pages),
    spam(word) AS (VALUES ('(?:ads|adult|bets|casino|pills|poker|porn|spam|viagra|xxx)')),
    blocklist(name, start) AS (
        SELECT nullif(regexp_extract(
            host, '(?:^|\.)((?:[^.]*-)?' || word || '(?:-[^.]*)?\..+)', 1), ''), ''
        FROM urls, spam
        UNION SELECT nullif(host, ''),
            nullif(regexp_extract(path, '(?s)^.*?[/-]' || word || '(?:-[^/]*)?/'), '')
        FROM urls, spam)
    SELECT page_id, host, path, arg_max(domain || folder, length(domain || folder)) AS rule,
           coalesce(arg_max(verdict, length(domain || folder)),
                    if(count(name) > 0, 'block', 'allow')) AS verdict,
           arg_max(name || start, length(name || start)) AS listed_as
    FROM urls
    LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, folder)
    LEFT JOIN blocklist ON ends_with('.' || host, '.' || name) AND starts_with(path, start)
    GROUP BY page_id, host, path"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"""

BENCHMARK_MATCHES = f"""
    WITH postings AS (
        SELECT doc_id, term, count(*) AS tf
        FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL),
    lengths AS (SELECT doc_id, sum(tf) AS length FROM postings GROUP BY ALL),
    corpus AS (SELECT count(*) AS documents, sum(length) AS terms FROM lengths),
    weights AS (
        SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
        FROM postings, corpus GROUP BY term, documents),
    norms AS (SELECT doc_id, 25 + 75 * length * documents // terms AS m FROM lengths, corpus),
    scores AS (
        SELECT item_id, doc_id,
               sum(weight * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
        FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)
        JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
        GROUP BY ALL)
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
           doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 10"""
