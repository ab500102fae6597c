-- Each page's verdict by the standard rules, found by trying every rule on every page.
WITH sites(verdict, site, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id,
           translate(
               coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
           list_max([
               {'length': length(word), 'pattern': '^' || word || '^'}
               FOR word IN regexp_extract_all(host, '[a-z0-9]+')
               IF word IN (
                   'bets', 'betting', 'casino', 'lottery', 'poker', 'adult', 'escort', 'porn',
                   'xxx', 'pills', 'viagra', 'spam', 'warez', 'ads', 'adserver'
               )
           ]).pattern AS unwanted
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule,
       coalesce(verdict, if(unwanted IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, unwanted, NULL) AS pattern
FROM parts
LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
