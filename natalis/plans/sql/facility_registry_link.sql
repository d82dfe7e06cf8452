-- December registry attributes per facility-year of births.
WITH newest AS (
    SELECT ano, max(loaded_at) AS loaded_at FROM birth_records GROUP BY ano
),
cur AS (
    SELECT b.* FROM birth_records b JOIN newest n ON b.ano = n.ano AND b.loaded_at = n.loaded_at
),
keyed AS (
    SELECT ano,
           CASE WHEN regexp_full_match(trim(CODESTAB), '[0-9]{1,7}') THEN lpad(trim(CODESTAB), 7, '0') END AS cnes,
           nullif(trim(CODMUNNASC), '') AS cod_mun,
           trim(GESTACAO) AS g, trim(STTRABPART) AS st, trim(STCESPARTO) AS sc,
           CASE WHEN regexp_full_match(trim(CONSPRENAT), '[+-]?[0-9]+') THEN TRY_CAST(trim(CONSPRENAT) AS INTEGER) END AS consprenat
    FROM cur
),
typed AS (
    SELECT *,
           CASE WHEN g IN ('1', '2', '3', '4') THEN
                    CASE WHEN st = '1' OR sc = '1' THEN 'eletivo'
                         WHEN coalesce(st, '') NOT IN ('1', '2', '3') AND coalesce(sc, '') NOT IN ('1', '2', '3') THEN NULL
                         ELSE 'espontaneo' END
                WHEN g IN ('5', '6') THEN 'termo' END AS tipo_premat
    FROM keyed WHERE cnes IS NOT NULL
),
preterm AS (
    SELECT cod_mun, cnes, ano, count(*)::BIGINT AS n_cnes,
           count(*) FILTER (WHERE tipo_premat = 'eletivo')::BIGINT AS tipopremat_eletivo,
           count(*) FILTER (WHERE tipo_premat = 'espontaneo')::BIGINT AS tipopremat_espontaneo,
           count(*) FILTER (WHERE tipo_premat = 'termo')::BIGINT AS tipopremat_termo,
           count(*) FILTER (WHERE consprenat < 6)::BIGINT AS consprenat_menor_que_6_consultas
    FROM typed GROUP BY cod_mun, cnes, ano
),
totals AS (
    SELECT cod_mun, cnes, ano, count(*)::BIGINT AS n_cnes FROM typed GROUP BY cod_mun, cnes, ano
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
dec2 AS (
    SELECT *, CASE WHEN regexp_full_match(trim(CNES), '[0-9]{1,7}') THEN lpad(trim(CNES), 7, '0') END AS canon
    FROM flat WHERE mes_competen = 12
),
fullsnap AS (
    SELECT canon AS cnes, ano_competen AS ano,
           arg_min_null(UF, (query_id, page_no, row_no)) AS UF,
           arg_min_null(cod_mun, (query_id, page_no, row_no)) AS cod_mun,
           arg_min_null(municipio_estabelecimento, (query_id, page_no, row_no)) AS municipio_estabelecimento,
           arg_min_null(pf_pj, (query_id, page_no, row_no)) AS pf_pj,
           arg_min_null(def_tp_prest, (query_id, page_no, row_no)) AS def_tp_prest,
           arg_min_null(vinc_sus, (query_id, page_no, row_no)) AS vinc_sus,
           arg_min_null(salas_parto_normal, (query_id, page_no, row_no)) AS salas_parto_normal,
           arg_min_null(leitos_prepartos, (query_id, page_no, row_no)) AS leitos_prepartos,
           arg_min_null(cont, (query_id, page_no, row_no)) AS cont
    FROM dec2 WHERE canon IS NOT NULL GROUP BY canon, ano_competen
),
reglink AS (
    SELECT t.cod_mun, t.cnes, t.ano, t.n_cnes, s.vinc_sus, s.def_tp_prest, s.salas_parto_normal,
           s.leitos_prepartos, s.cnes IS NOT NULL AS matched
    FROM totals t LEFT JOIN fullsnap s ON t.cnes = s.cnes AND t.ano = s.ano AND t.cod_mun = s.cod_mun
)
SELECT * FROM reglink
