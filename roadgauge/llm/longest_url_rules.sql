-- Every rule tried on every page; without one that fits, spam words in the host decide.
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
), urls AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), judged AS (
    SELECT
        *,
        (
            SELECT arg_max(rules, length(rule_host || rule_path)) FROM rules
            WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
        ) AS best,
        list_min(list_intersect(
            regexp_split_to_array(host, '[.-]'),
            ['bets', 'betting', 'casino', 'pills', 'poker', 'porn', 'viagra', 'xxx']
        )) AS word
    FROM urls
)
SELECT
    page_id, host, path,
    best.rule_host || best.rule_path AS rule,
    coalesce(best.verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
    if(best.verdict IS NULL, word, NULL) AS blocked_word
FROM judged
