-- Per year and field: values missing, nulled by cleaning, and kept.
WITH newest AS (
    SELECT ano, max(loaded_at) AS loaded_at FROM birth_records GROUP BY ano
),
cur AS (
    SELECT b.* FROM birth_records b JOIN newest n ON b.ano = n.ano AND b.loaded_at = n.loaded_at
),
flags AS (
    SELECT ano, 'CODESTAB' AS field, nullif(trim(CODESTAB), '') IS NULL AS missing, (CASE WHEN regexp_full_match(trim(CODESTAB), '[0-9]{1,7}') THEN lpad(trim(CODESTAB), 7, '0') END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'LOCNASC' AS field, nullif(trim(LOCNASC), '') IS NULL AS missing, (CASE trim(LOCNASC) WHEN '1' THEN 'hospital' WHEN '2' THEN 'outros estabelecimentos de saúde' WHEN '3' THEN 'domicílio' WHEN '4' THEN 'outros' WHEN '5' THEN 'aldeia indígena' END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'IDADEMAE' AS field, nullif(trim(IDADEMAE), '') IS NULL AS missing, (CASE WHEN (CASE WHEN regexp_full_match(trim(IDADEMAE), '[+-]?[0-9]+') THEN TRY_CAST(trim(IDADEMAE) AS INTEGER) END) = 99 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(IDADEMAE), '[+-]?[0-9]+') THEN TRY_CAST(trim(IDADEMAE) AS INTEGER) END) END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'ESTCIVMAE' AS field, nullif(trim(ESTCIVMAE), '') IS NULL AS missing, (CASE trim(ESTCIVMAE) WHEN '1' THEN 'solteira' WHEN '2' THEN 'casada' WHEN '3' THEN 'viúva' WHEN '4' THEN 'separada judicialmente/divorciada' WHEN '5' THEN 'união estável' END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'ESCMAE2010' AS field, nullif(trim(ESCMAE2010), '') IS NULL AS missing, (CASE trim(ESCMAE2010) WHEN '0' THEN 'sem escolaridade' WHEN '1' THEN 'fundamental 1 (1 a 4 série)' WHEN '2' THEN 'fundamental 2 (5 a 8 série)' WHEN '3' THEN 'médio' WHEN '4' THEN 'superior incompleto' WHEN '5' THEN 'superior completo' END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'QTDFILVIVO' AS field, nullif(trim(QTDFILVIVO), '') IS NULL AS missing, (CASE WHEN (CASE WHEN regexp_full_match(trim(QTDFILVIVO), '[+-]?[0-9]+') THEN TRY_CAST(trim(QTDFILVIVO) AS INTEGER) END) > 10 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(QTDFILVIVO), '[+-]?[0-9]+') THEN TRY_CAST(trim(QTDFILVIVO) AS INTEGER) END) END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'QTDGESTANT' AS field, nullif(trim(QTDGESTANT), '') IS NULL AS missing, (CASE WHEN (CASE WHEN regexp_full_match(trim(QTDGESTANT), '[+-]?[0-9]+') THEN TRY_CAST(trim(QTDGESTANT) AS INTEGER) END) > 15 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(QTDGESTANT), '[+-]?[0-9]+') THEN TRY_CAST(trim(QTDGESTANT) AS INTEGER) END) END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'GESTACAO' AS field, nullif(trim(GESTACAO), '') IS NULL AS missing, (CASE trim(GESTACAO) WHEN '1' THEN 'menos de 22 semanas' WHEN '2' THEN 'de 22 a 27 semanas' WHEN '3' THEN 'de 28 a 31 semanas' WHEN '4' THEN 'de 32 a 36 semanas' WHEN '5' THEN 'de 37 a 41 semanas' WHEN '6' THEN 'de 42 semanas ou mais' END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'GRAVIDEZ' AS field, nullif(trim(GRAVIDEZ), '') IS NULL AS missing, (CASE trim(GRAVIDEZ) WHEN '1' THEN 'única' WHEN '2' THEN 'dupla' WHEN '3' THEN 'tripla ou mais' END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'PARTO' AS field, nullif(trim(PARTO), '') IS NULL AS missing, (CASE trim(PARTO) WHEN '1' THEN 'vaginal' WHEN '2' THEN 'cesáreo' END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'CONSULTAS' AS field, nullif(trim(CONSULTAS), '') IS NULL AS missing, (CASE trim(CONSULTAS) WHEN '1' THEN 'nenhuma' WHEN '2' THEN 'de 1 a 3' WHEN '3' THEN 'de 4 a 6' WHEN '4' THEN '7 e mais' END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'SEXO' AS field, nullif(trim(SEXO), '') IS NULL AS missing, (CASE trim(SEXO) WHEN '1' THEN 'masculino' WHEN 'M' THEN 'masculino' WHEN '2' THEN 'feminino' WHEN 'F' THEN 'feminino' END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'RACACOR' AS field, nullif(trim(RACACOR), '') IS NULL AS missing, (CASE trim(RACACOR) WHEN '1' THEN 'branca' WHEN '2' THEN 'preta' WHEN '3' THEN 'amarela' WHEN '4' THEN 'parda' WHEN '5' THEN 'indígena' END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'APGAR1' AS field, nullif(trim(APGAR1), '') IS NULL AS missing, (CASE WHEN (CASE WHEN regexp_full_match(trim(APGAR1), '[+-]?[0-9]+') THEN TRY_CAST(trim(APGAR1) AS INTEGER) END) = 99 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(APGAR1), '[+-]?[0-9]+') THEN TRY_CAST(trim(APGAR1) AS INTEGER) END) END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'APGAR5' AS field, nullif(trim(APGAR5), '') IS NULL AS missing, (CASE WHEN (CASE WHEN regexp_full_match(trim(APGAR5), '[+-]?[0-9]+') THEN TRY_CAST(trim(APGAR5) AS INTEGER) END) = 99 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(APGAR5), '[+-]?[0-9]+') THEN TRY_CAST(trim(APGAR5) AS INTEGER) END) END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'PESO' AS field, nullif(trim(PESO), '') IS NULL AS missing, (CASE WHEN (CASE WHEN regexp_full_match(trim(PESO), '[+-]?[0-9]+') THEN TRY_CAST(trim(PESO) AS INTEGER) END) = 9999 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(PESO), '[+-]?[0-9]+') THEN TRY_CAST(trim(PESO) AS INTEGER) END) END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'IDANOMAL' AS field, nullif(trim(IDANOMAL), '') IS NULL AS missing, (CASE trim(IDANOMAL) WHEN '1' THEN 'sim' WHEN '2' THEN 'não' END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'CONSPRENAT' AS field, nullif(trim(CONSPRENAT), '') IS NULL AS missing, ((CASE WHEN regexp_full_match(trim(CONSPRENAT), '[+-]?[0-9]+') THEN TRY_CAST(trim(CONSPRENAT) AS INTEGER) END)) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'MESPRENAT' AS field, nullif(trim(MESPRENAT), '') IS NULL AS missing, (CASE WHEN (CASE WHEN regexp_full_match(trim(MESPRENAT), '[+-]?[0-9]+') THEN TRY_CAST(trim(MESPRENAT) AS INTEGER) END) > 10 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(MESPRENAT), '[+-]?[0-9]+') THEN TRY_CAST(trim(MESPRENAT) AS INTEGER) END) END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'STTRABPART' AS field, nullif(trim(STTRABPART), '') IS NULL AS missing, (CASE trim(STTRABPART) WHEN '1' THEN 'sim' WHEN '2' THEN 'não' WHEN '3' THEN 'não se aplica' END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'STCESPARTO' AS field, nullif(trim(STCESPARTO), '') IS NULL AS missing, (CASE trim(STCESPARTO) WHEN '1' THEN 'sim' WHEN '2' THEN 'não' WHEN '3' THEN 'não se aplica' END) IS NULL AS gone FROM cur
    UNION ALL
    SELECT ano, 'RACACORMAE' AS field, nullif(trim(RACACORMAE), '') IS NULL AS missing, (CASE trim(RACACORMAE) WHEN '1' THEN 'branca' WHEN '2' THEN 'preta' WHEN '3' THEN 'amarela' WHEN '4' THEN 'parda' WHEN '5' THEN 'indígena' END) IS NULL AS gone FROM cur
)
SELECT ano, field, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE missing)::BIGINT AS n_missing,
       count(*) FILTER (WHERE NOT missing AND gone)::BIGINT AS n_nulled,
       count(*) FILTER (WHERE NOT missing AND NOT gone)::BIGINT AS n_kept
FROM flags GROUP BY ano, field
