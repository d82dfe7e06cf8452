-- Municipal and state indices joined by normalised names.
WITH dir AS (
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
)
SELECT * FROM linked
