-- Municipalities without a socioeconomic or class match, with births.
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
flags AS (
    SELECT cod_mun, first(nome_mun) AS nome_mun, first(nome_uf) AS nome_uf,
           NOT bool_or(sigla_uf IS NOT NULL) AS no_socioeconomic,
           NOT bool_or(class_geo IS NOT NULL) AS no_geo_class
    FROM profile GROUP BY cod_mun
),
births AS (
    SELECT cod_mun, count(*)::BIGINT AS n FROM typed GROUP BY cod_mun
)
SELECT f.cod_mun, f.nome_mun, f.nome_uf, f.no_socioeconomic, f.no_geo_class, coalesce(b.n, 0)::BIGINT AS n_births
FROM flags f LEFT JOIN births b ON f.cod_mun = b.cod_mun
WHERE f.no_socioeconomic OR f.no_geo_class
