-- Elective, spontaneous, term and few-visit births per facility-year.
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
)
SELECT * FROM preterm
