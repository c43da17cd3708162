-- uses: org_base_rebuild
WITH RECURSIVE held (org_id, identifier) AS (
    SELECT org_id, unnest([
        'phone ' || nullif(owner_phone, ''),
        'tax ' || nullif(if(gstin = 'GSTIN', gstin_value, ''), '')])
    FROM org_base_rebuild
),
reach (org_id, member) AS (
    SELECT org_id, org_id FROM orgs
    UNION
    SELECT reach.org_id, other.org_id
    FROM reach
    JOIN held own ON own.org_id = member
    JOIN held other USING (identifier)
)
SELECT org_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY org_id
