WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), rests AS (
    SELECT page_id,
           split_part(split_part(
               CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END,
               '?', 1), '#', 1) AS rest
    FROM pages
), parts AS (
    SELECT page_id,
           translate(split_part(rest, '/', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           substr(rest, length(split_part(rest, '/', 1)) + 1) AS path
    FROM rests
)
SELECT page_id, host, path,
       arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       arg_max(verdict, length(rule_host || rule_path)) AS verdict
FROM parts
LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host))
               AND starts_with(path, rule_path)
GROUP BY ALL
