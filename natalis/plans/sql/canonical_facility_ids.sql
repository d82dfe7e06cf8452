-- Raw facility ids of births and registry with canonical form and uses.
WITH newest AS (
    SELECT ano, max(loaded_at) AS loaded_at FROM birth_records GROUP BY ano
),
cur AS (
    SELECT b.* FROM birth_records b JOIN newest n ON b.ano = n.ano AND b.loaded_at = n.loaded_at
),
page_keep AS (
    SELECT query_id, page_no, arg_min(page_id, (fetched_at, page_id)) AS page_id
    FROM registry_pages GROUP BY query_id, page_no
),
heads AS (
    SELECT query_id, arg_min([c.name FOR c IN columns], (fetched_at, page_id)) AS names
    FROM registry_pages WHERE page_no = 0 AND len(columns) > 0 GROUP BY query_id
),
kept_pages AS (
    SELECT p.* FROM registry_pages p JOIN page_keep k ON p.page_id = k.page_id
),
cells AS (
    SELECT p.query_id, p.page_no, (u.i - 1)::INTEGER AS row_no, p.rows[u.i] AS cells, h.names
    FROM kept_pages p LEFT JOIN heads h ON p.query_id = h.query_id,
         LATERAL (SELECT unnest(range(1, len(p.rows) + 1)) AS i) u
),
flat AS (
    SELECT query_id, page_no, row_no,
           cells[list_position(names, 'UF')] AS UF,
           cells[list_position(names, 'mun_adotado')] AS mun_adotado,
           cells[list_position(names, 'municipio_estabelecimento')] AS municipio_estabelecimento,
           cells[list_position(names, 'cod_mun')] AS cod_mun,
           cells[list_position(names, 'CNES')] AS CNES,
           cells[list_position(names, 'pf_pj')] AS pf_pj,
           cells[list_position(names, 'IR')] AS IR,
           cells[list_position(names, 'def_retencao')] AS def_retencao,
           cells[list_position(names, 'def_atividade')] AS def_atividade,
           cells[list_position(names, 'def_tp_prest')] AS def_tp_prest,
           CASE WHEN regexp_full_match(trim(cells[list_position(names, 'vinc_sus')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(cells[list_position(names, 'vinc_sus')]) AS INTEGER) END AS vinc_sus,
           CASE WHEN regexp_full_match(trim(cells[list_position(names, 'salas_pre_parto')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(cells[list_position(names, 'salas_pre_parto')]) AS INTEGER) END AS salas_pre_parto,
           CASE WHEN regexp_full_match(trim(cells[list_position(names, 'salas_parto_normal')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(cells[list_position(names, 'salas_parto_normal')]) AS INTEGER) END AS salas_parto_normal,
           CASE WHEN regexp_full_match(trim(cells[list_position(names, 'salas_curetagem')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(cells[list_position(names, 'salas_curetagem')]) AS INTEGER) END AS salas_curetagem,
           CASE WHEN regexp_full_match(trim(cells[list_position(names, 'salas_cirurgia')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(cells[list_position(names, 'salas_cirurgia')]) AS INTEGER) END AS salas_cirurgia,
           CASE WHEN regexp_full_match(trim(cells[list_position(names, 'centrobs')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(cells[list_position(names, 'centrobs')]) AS INTEGER) END AS centrobs,
           CASE WHEN regexp_full_match(trim(cells[list_position(names, 'leitos_recup')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(cells[list_position(names, 'leitos_recup')]) AS INTEGER) END AS leitos_recup,
           CASE WHEN regexp_full_match(trim(cells[list_position(names, 'leitos_prepartos')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(cells[list_position(names, 'leitos_prepartos')]) AS INTEGER) END AS leitos_prepartos,
           CASE WHEN regexp_full_match(trim(cells[list_position(names, 'ano_competen')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(cells[list_position(names, 'ano_competen')]) AS INTEGER) END AS ano_competen,
           CASE WHEN regexp_full_match(trim(cells[list_position(names, 'mes_competen')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(cells[list_position(names, 'mes_competen')]) AS INTEGER) END AS mes_competen,
           CASE WHEN regexp_full_match(trim(cells[list_position(names, 'cont')]), '[+-]?[0-9]+') THEN TRY_CAST(trim(cells[list_position(names, 'cont')]) AS BIGINT) END AS cont
    FROM cells
),
ids AS (
    SELECT CODESTAB AS raw_id, 1 AS b, 0 AS r FROM cur WHERE CODESTAB IS NOT NULL
    UNION ALL
    SELECT CNES AS raw_id, 0 AS b, 1 AS r FROM flat WHERE CNES IS NOT NULL
)
SELECT raw_id,
       CASE WHEN regexp_full_match(trim(raw_id), '[0-9]{1,7}') THEN lpad(trim(raw_id), 7, '0') END AS canonical_id,
       sum(b)::BIGINT AS n_births, sum(r)::BIGINT AS n_registry_rows
FROM ids GROUP BY raw_id
