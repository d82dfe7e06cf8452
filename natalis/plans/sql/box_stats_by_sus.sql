-- Box-plot statistics of 2020 preterm shares by public-system link.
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
dir AS (
    SELECT *, row_number() OVER () AS _row FROM territorial_directory
),
dim AS (
    SELECT substr(codigo_municipio_completo, 1, 6) AS cod_mun, codigo_municipio_completo,
           arg_min_null(nome_municipio, _row) AS nome_mun, arg_min_null(uf, _row) AS uf,
           arg_min_null(nome_uf, _row) AS nome_uf
    FROM dir WHERE regexp_full_match(codigo_municipio_completo, '[0-9]{7}')
    GROUP BY codigo_municipio_completo
),
socio AS (
    SELECT upper(trim(strip_accents(regexp_replace(trim(municipio), '\p{P}', '', 'g')))) AS k_mun, upper(trim(strip_accents(regexp_replace(trim(estado), '\p{P}', '', 'g')))) AS k_uf, sigla AS sigla_uf,
           idhm_2010_municipio, idhm_2010_estado, indice_de_gini_2010_municipio, indice_de_gini_2010_estado
    FROM socioeconomic
),
linked AS (
    SELECT d.cod_mun, d.nome_mun, d.nome_uf, s.sigla_uf, s.idhm_2010_municipio, s.idhm_2010_estado,
           s.indice_de_gini_2010_municipio, s.indice_de_gini_2010_estado
    FROM dim d LEFT JOIN socio s ON upper(trim(strip_accents(regexp_replace(trim(d.nome_mun), '\p{P}', '', 'g')))) = s.k_mun AND upper(trim(strip_accents(regexp_replace(trim(d.nome_uf), '\p{P}', '', 'g')))) = s.k_uf
),
geo AS (
    SELECT upper(trim(strip_accents(regexp_replace(trim(MUNICIPIO), '\p{P}', '', 'g')))) AS k_mun, UF AS k_sigla, CLASS_GEO AS class_geo FROM geo_classes
),
profile AS (
    SELECT l.*, g.class_geo,
           CASE g.class_geo WHEN 'Urbano' THEN 'Urbano'
                            WHEN 'Intermediário Adjacente' THEN 'Inter.' WHEN 'Intermediário Remoto' THEN 'Inter.'
                            WHEN 'Rural Adjacente' THEN 'Rural' WHEN 'Rural Remoto' THEN 'Rural' END AS tipo_cnes
    FROM linked l LEFT JOIN geo g ON upper(trim(strip_accents(regexp_replace(trim(l.nome_mun), '\p{P}', '', 'g')))) = g.k_mun AND l.sigla_uf = g.k_sigla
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
dec AS (
    SELECT query_id, page_no, row_no, ano_competen, cod_mun AS reg_mun, vinc_sus AS reg_sus,
           CASE WHEN regexp_full_match(trim(CNES), '[0-9]{1,7}') THEN lpad(trim(CNES), 7, '0') END AS canon
    FROM flat WHERE mes_competen = 12
),
snap AS (
    SELECT canon AS cnes, ano_competen AS ano,
           arg_min_null(reg_mun, (query_id, page_no, row_no)) AS cod_mun,
           arg_min_null(reg_sus, (query_id, page_no, row_no)) AS vinc_sus
    FROM dec WHERE canon IS NOT NULL GROUP BY canon, ano_competen
),
panel AS (
    SELECT concat(coalesce(p.cod_mun, 'NA'), '-', p.cnes) AS chave_id, p.ano, f.nome_uf, f.sigla_uf, p.cod_mun,
           f.nome_mun, p.cnes, f.tipo_cnes, p.n_cnes, p.tipopremat_eletivo, p.tipopremat_espontaneo,
           p.consprenat_menor_que_6_consultas, s.vinc_sus, f.idhm_2010_municipio, f.idhm_2010_estado,
           f.indice_de_gini_2010_municipio, f.indice_de_gini_2010_estado
    FROM preterm p LEFT JOIN profile f ON p.cod_mun = f.cod_mun
                   LEFT JOIN snap s ON p.cnes = s.cnes AND p.ano = s.ano AND p.cod_mun = s.cod_mun
),
vals AS (
    SELECT CASE WHEN vinc_sus = 0 THEN 'Não' ELSE 'Sim' END AS grupo, v.variable, v.value
    FROM panel,
         LATERAL (VALUES ('espontaneo', tipopremat_espontaneo / n_cnes),
                         ('eletivo', tipopremat_eletivo / n_cnes)) v(variable, value)
    WHERE ano = 2020 AND vinc_sus IS NOT NULL
),
q AS (
    SELECT grupo, variable, count(*)::BIGINT AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM vals GROUP BY grupo, variable
)
SELECT q.grupo, q.variable, q.n, q.q1, q.median, q.q3,
       min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS lower,
       max(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper,
       count(*) FILTER (WHERE v.value < q.q1 - 1.5 * (q.q3 - q.q1) OR v.value > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS n_outliers
FROM q JOIN vals v ON q.grupo = v.grupo AND q.variable = v.variable
GROUP BY q.grupo, q.variable, q.n, q.q1, q.median, q.q3
