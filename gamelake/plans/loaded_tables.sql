-- Loaded match tables computed in plain SQL (DuckDB dialect) straight from
-- the landed inputs.  It states the load rules independently of the Spark
-- plan: tracked accounts, candidate validation, the per-match choice, and
-- the five tables.  Used by the tests as the expected result; queries append
-- their own SELECT after this WITH list.
WITH
norm_roster AS (
    SELECT DISTINCT
        lower(regexp_replace(game_name, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS name_key,
        lower(regexp_replace(tag_line, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS tag_key
    FROM roster WHERE tag_line IS NOT NULL
),
norm_accounts AS (
    SELECT puuid,
        lower(regexp_replace(game_name, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS name_key,
        lower(regexp_replace(tag_line, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS tag_key
    FROM accounts
),
tracked AS (
    SELECT a.puuid, a.name_key AS username
    FROM norm_accounts a WHERE EXISTS (
        SELECT 1 FROM norm_roster r WHERE r.name_key = a.name_key AND r.tag_key = a.tag_key)
),
landed AS (
    SELECT match_id, requested_for, fetched_at, http_status, body,
        (http_status = 200 AND body IS NOT NULL) AS candidate,
        coalesce(json_valid(body), false)
            AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body ELSE '0' END) = 'OBJECT' AS is_json
    FROM match_payloads
),
typed AS (
    SELECT *, CASE WHEN candidate AND is_json THEN try(json_transform(CASE WHEN candidate AND is_json THEN body ELSE '{}' END, '{"info": {
        "gameCreation": "BIGINT", "gameDuration": "BIGINT", "gameMode": "VARCHAR", "queueId": "INTEGER",
        "gameVersion": "VARCHAR", "participants": [{"puuid": "VARCHAR", "championName": "VARCHAR",
        "teamId": "INTEGER", "lane": "VARCHAR", "teamPosition": "VARCHAR", "win": "BOOLEAN", "item0": "BIGINT", "item1": "BIGINT",
        "item2": "BIGINT", "item3": "BIGINT", "item4": "BIGINT", "item5": "BIGINT", "item6": "BIGINT",
        "item7": "BIGINT", "kills": "BIGINT", "deaths": "BIGINT", "assists": "BIGINT", "goldEarned": "BIGINT",
        "totalMinionsKilled": "BIGINT", "neutralMinionsKilled": "BIGINT", "visionScore": "BIGINT",
        "totalDamageDealtToChampions": "BIGINT",
        "perks": {"styles": [{"style": "INTEGER", "selections": [{"perk": "INTEGER"}]}]}}]}}')).info END AS info
    FROM landed
),
row_parts AS (
    SELECT t.match_id, t.fetched_at, t.body, s.pos, t.info.participants[s.pos + 1] AS p
    FROM typed t, LATERAL (SELECT unnest(range(len(t.info.participants))) AS pos) s
    WHERE t.candidate AND t.is_json AND t.info.participants IS NOT NULL
),
row_tracked AS (
    SELECT rp.match_id, rp.fetched_at, rp.body,
        count(*) AS n_tracked,
        bool_and(rp.p.win IS NOT NULL AND rp.p.lane IS NOT NULL) AS complete
    FROM row_parts rp JOIN tracked tr ON rp.p.puuid = tr.puuid
    GROUP BY ALL
),
judged AS (
    SELECT t.*,
        CASE
            WHEN NOT t.candidate THEN NULL
            WHEN NOT t.is_json THEN 'bad_json'
            WHEN t.info IS NULL OR t.info.gameCreation IS NULL OR t.info.gameDuration IS NULL
                OR t.info.gameVersion IS NULL OR t.info.participants IS NULL OR len(t.info.participants) = 0
                OR list_bool_or(list_transform(t.info.participants,
                    lambda x: x IS NULL OR x.puuid IS NULL OR x.championName IS NULL OR x.teamId IS NULL))
                THEN 'missing_field'
            WHEN coalesce(rt.n_tracked, 0) = 0 THEN 'no_tracked_player'
            WHEN NOT rt.complete THEN 'tracked_missing_field'
        END AS reason
    FROM typed t LEFT JOIN (SELECT DISTINCT * FROM row_tracked) rt
        ON rt.match_id = t.match_id AND rt.fetched_at = t.fetched_at AND rt.body = t.body
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY match_id ORDER BY (candidate AND reason IS NULL) DESC, fetched_at, body, requested_for) AS valid_rank,
        row_number() OVER (PARTITION BY match_id ORDER BY candidate DESC, fetched_at, body, requested_for) AS first_rank
    FROM judged
),
outcome AS (
    SELECT match_id,
        CASE WHEN bool_or(candidate AND reason IS NULL) THEN 'loaded'
             WHEN NOT bool_or(candidate) THEN 'skipped' ELSE 'quarantined' END AS status,
        CASE WHEN bool_or(candidate AND reason IS NULL) OR NOT bool_or(candidate) THEN NULL
             ELSE max(CASE WHEN first_rank = 1 THEN reason END) END AS reason
    FROM ranked GROUP BY match_id
),
chosen AS (
    SELECT r.match_id, r.fetched_at, r.requested_for, r.body, r.info
    FROM ranked r JOIN outcome o ON o.match_id = r.match_id
    WHERE o.status = 'loaded' AND r.valid_rank = 1
),
parts AS (
    SELECT c.match_id, s.pos, c.info.participants[s.pos + 1] AS p
    FROM chosen c, LATERAL (SELECT unnest(range(len(c.info.participants))) AS pos) s
),
tracked_parts AS (
    SELECT pa.match_id, pa.pos, pa.p, tr.puuid, tr.username,
        row_number() OVER (PARTITION BY pa.match_id, tr.puuid ORDER BY pa.pos) AS occurrence
    FROM parts pa JOIN tracked tr ON pa.p.puuid = tr.puuid
),
first_tracked AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, username ORDER BY pos) AS user_rank
    FROM tracked_parts WHERE occurrence = 1
),
first_tracked_pos AS (
    SELECT match_id, min(pos) AS pos FROM tracked_parts GROUP BY match_id
),
matches AS (
    SELECT match_id,
        CASE WHEN strpos(info.gameVersion, '.') = 0 THEN info.gameVersion
             WHEN strpos(substr(info.gameVersion, strpos(info.gameVersion, '.') + 1), '.') = 0 THEN info.gameVersion
             ELSE substr(info.gameVersion, 1, strpos(info.gameVersion, '.') + strpos(substr(info.gameVersion, strpos(info.gameVersion, '.') + 1), '.') - 1)
        END AS patch_id,
        make_timestamp(info.gameCreation * 1000) AS datetime,
        CAST(info.gameDuration AS DOUBLE) AS game_duration,
        CASE WHEN info.gameMode IS NULL THEN 'Unknown'
             WHEN info.gameMode = 'CLASSIC' AND info.queueId IN (420, 440) THEN 'Ranked'
             WHEN info.gameMode = 'CLASSIC' THEN 'Norms'
             ELSE info.gameMode END AS game_mode,
        CAST(NULL AS VARCHAR) AS region
    FROM chosen
),
player_info AS (
    SELECT ft.match_id, ft.username, CAST(ft.p.teamId AS VARCHAR) AS team_id,
        ft.p.championName AS player_champ,
        coalesce((SELECT o.p.championName FROM parts o
                  WHERE o.match_id = ft.match_id AND o.p.lane = ft.p.lane AND o.p.teamId <> ft.p.teamId
                    AND o.p.puuid <> ft.p.puuid
                  ORDER BY o.pos LIMIT 1), 'Unknown') AS opposing_champ,
        ft.p.win AS win, ft.p.lane AS lane_played
    FROM first_tracked ft WHERE ft.user_rank = 1
),
sides AS (
    SELECT pa.match_id, pa.pos, pa.p.championName AS champ,
        (pa.p.teamId = rp.p.teamId) AS friend,
        row_number() OVER (PARTITION BY pa.match_id, (pa.p.teamId = rp.p.teamId) ORDER BY pa.pos) AS k
    FROM parts pa JOIN first_tracked_pos r ON r.match_id = pa.match_id
    JOIN parts rp ON rp.match_id = r.match_id AND rp.pos = r.pos
),
champs AS (
    SELECT c.match_id,
        max(CASE WHEN friend AND k = 1 THEN champ END) AS friend_champ1,
        max(CASE WHEN friend AND k = 2 THEN champ END) AS friend_champ2,
        max(CASE WHEN friend AND k = 3 THEN champ END) AS friend_champ3,
        max(CASE WHEN friend AND k = 4 THEN champ END) AS friend_champ4,
        max(CASE WHEN friend AND k = 5 THEN champ END) AS friend_champ5,
        max(CASE WHEN NOT friend AND k = 1 THEN champ END) AS enemy_champ1,
        max(CASE WHEN NOT friend AND k = 2 THEN champ END) AS enemy_champ2,
        max(CASE WHEN NOT friend AND k = 3 THEN champ END) AS enemy_champ3,
        max(CASE WHEN NOT friend AND k = 4 THEN champ END) AS enemy_champ4,
        max(CASE WHEN NOT friend AND k = 5 THEN champ END) AS enemy_champ5
    FROM chosen c LEFT JOIN sides s ON s.match_id = c.match_id
    GROUP BY c.match_id
),
champ_source AS (
    SELECT pa.match_id, pa.p.championName AS champ_name, pa.pos, pa.p,
        row_number() OVER (PARTITION BY pa.match_id, pa.p.championName
            ORDER BY (EXISTS (SELECT 1 FROM tracked tr WHERE tr.puuid = pa.p.puuid)) DESC, pa.pos) AS pick
    FROM parts pa WHERE pa.p.championName IS NOT NULL AND pa.p.championName <> ''
),
item_version AS (
    SELECT versions[1] AS version FROM patch_versions ORDER BY fetched_at DESC LIMIT 1
),
item_dim AS (
    SELECT CAST(k AS BIGINT) AS item_id, json_extract_string(ic.body, '$.data."' || k || '".name') AS item_name
    FROM item_catalogs ic JOIN item_version v ON v.version = ic.version,
        LATERAL (SELECT unnest(json_keys(json_extract(ic.body, '$.data'))) AS k) ks
    WHERE regexp_full_match(k, '[+-]?[0-9]+')
),
rune_list AS (
    SELECT rt.tree_id, s.slot, r.rune_pos, rt.slots[s.slot + 1].runes[r.rune_pos + 1] AS rune
    FROM (SELECT DISTINCT tree_id, slots FROM rune_trees WHERE version = '31.5.1') rt,
        LATERAL (SELECT unnest(range(len(rt.slots))) AS slot) s,
        LATERAL (SELECT unnest(range(len(rt.slots[s.slot + 1].runes))) AS rune_pos) r
),
rune_dim AS (
    SELECT rune.id AS rune_id, arg_max(rune.name, CAST(tree_id AS BIGINT) * 1000000 + slot * 1000 + rune_pos) AS rune_name
    FROM rune_list GROUP BY rune.id
),
item_ids AS (
    SELECT match_id, champ_name,
        p.perks.styles[1].selections[1].perk AS primary_id,
        p.perks.styles[2].selections[1].perk AS secondary_id,
        p.item0 AS i1, p.item1 AS i2, p.item2 AS i3, p.item3 AS i4, p.item4 AS i5, p.item5 AS i6,
        p.item6 AS i7, p.item7 AS i8
    FROM champ_source WHERE pick = 1
),
items AS (
    SELECT x.match_id, x.champ_name,
        CASE WHEN x.primary_id IS NULL THEN NULL
             ELSE coalesce((SELECT rune_name FROM rune_dim WHERE rune_id = x.primary_id), 'Unknown (' || x.primary_id || ')') END AS primary_rune,
        CASE WHEN x.secondary_id IS NULL THEN NULL
             ELSE coalesce((SELECT rune_name FROM rune_dim WHERE rune_id = x.secondary_id), 'Unknown (' || x.secondary_id || ')') END AS secondary_rune,
        coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i1), 'Unknown') AS item1, CAST(NULL AS DOUBLE) AS purchase_time1,
        coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i2), 'Unknown') AS item2, CAST(NULL AS DOUBLE) AS purchase_time2,
        coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i3), 'Unknown') AS item3, CAST(NULL AS DOUBLE) AS purchase_time3,
        coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i4), 'Unknown') AS item4, CAST(NULL AS DOUBLE) AS purchase_time4,
        coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i5), 'Unknown') AS item5, CAST(NULL AS DOUBLE) AS purchase_time5,
        coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i6), 'Unknown') AS item6, CAST(NULL AS DOUBLE) AS purchase_time6,
        coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i7), 'Unknown') AS item7, CAST(NULL AS DOUBLE) AS purchase_time7,
        coalesce((SELECT item_name FROM item_dim WHERE item_id = x.i8), 'Unknown') AS item8, CAST(NULL AS DOUBLE) AS purchase_time8
    FROM item_ids x
),
champ_stats AS (
    SELECT match_id, champ_name,
        coalesce(p.goldEarned, 0) AS gold_earned, coalesce(p.kills, 0) AS kills,
        coalesce(p.deaths, 0) AS deaths, coalesce(p.assists, 0) AS assists,
        coalesce(p.totalMinionsKilled, 0) + coalesce(p.neutralMinionsKilled, 0) AS cs,
        coalesce(p.visionScore, 0) AS vision_score
    FROM champ_source WHERE pick = 1
)
