WITH rules (host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), domains (host) AS (
    SELECT site || '.' || suffix
    FROM (SELECT unnest(['ads-track', 'adult-x', 'casino-win', 'cheap-pills', 'free-bets', 'spam-farm']) AS site),
        (SELECT unnest(['example.com', 'example.net', 'example.org']) AS suffix)
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
    coalesce(rules.verdict, if(domains.host IS NULL, 'allow', 'block')) AS verdict, domains.host AS blocked_domain
FROM urls
LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
LEFT JOIN domains ON ends_with(
    '.' || regexp_replace(split_part(urls.host, '@', -1), '[.]?(:[0-9]*)?$', ''), '.' || domains.host)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, length(domains.host) DESC) = 1
