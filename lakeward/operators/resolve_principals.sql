-- The principal each grant change's role resolves to for its environment.
SELECT g.seq, r.role, p.principal_id
FROM grant_changes g, LATERAL (SELECT CASE WHEN g.grant_kind = 'TAG_MANAGEMENT' OR position('{env}' IN g.role_name) = 0 THEN g.role_name
       ELSE substr(g.role_name, 1, position('{env}' IN g.role_name) - 1) || g.env || substr(g.role_name, position('{env}' IN g.role_name) + 5) END AS role) r
LEFT JOIN principals p ON p.role_name = r.role
