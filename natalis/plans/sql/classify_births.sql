-- Banded numeric fields and preterm type of the current births.
WITH newest AS (
    SELECT ano, max(loaded_at) AS loaded_at FROM birth_records GROUP BY ano
),
cur AS (
    SELECT b.* FROM birth_records b JOIN newest n ON b.ano = n.ano AND b.loaded_at = n.loaded_at
),
clean AS (
    SELECT ano AS ano,
           CASE WHEN regexp_full_match(trim(CODESTAB), '[0-9]{1,7}') THEN lpad(trim(CODESTAB), 7, '0') END AS codestab,
           nullif(trim(CODMUNNASC), '') AS codmunnasc,
           nullif(trim(CODMUNRES), '') AS codmunres,
           CASE WHEN (CASE WHEN regexp_full_match(trim(IDADEMAE), '[+-]?[0-9]+') THEN TRY_CAST(trim(IDADEMAE) AS INTEGER) END) = 99 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(IDADEMAE), '[+-]?[0-9]+') THEN TRY_CAST(trim(IDADEMAE) AS INTEGER) END) END AS idademae,
           CASE WHEN (CASE WHEN regexp_full_match(trim(QTDFILVIVO), '[+-]?[0-9]+') THEN TRY_CAST(trim(QTDFILVIVO) AS INTEGER) END) > 10 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(QTDFILVIVO), '[+-]?[0-9]+') THEN TRY_CAST(trim(QTDFILVIVO) AS INTEGER) END) END AS qtdfilvivo,
           CASE WHEN (CASE WHEN regexp_full_match(trim(QTDGESTANT), '[+-]?[0-9]+') THEN TRY_CAST(trim(QTDGESTANT) AS INTEGER) END) > 15 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(QTDGESTANT), '[+-]?[0-9]+') THEN TRY_CAST(trim(QTDGESTANT) AS INTEGER) END) END AS qtdgestant,
           CASE WHEN (CASE WHEN regexp_full_match(trim(APGAR1), '[+-]?[0-9]+') THEN TRY_CAST(trim(APGAR1) AS INTEGER) END) = 99 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(APGAR1), '[+-]?[0-9]+') THEN TRY_CAST(trim(APGAR1) AS INTEGER) END) END AS apgar1,
           CASE WHEN (CASE WHEN regexp_full_match(trim(APGAR5), '[+-]?[0-9]+') THEN TRY_CAST(trim(APGAR5) AS INTEGER) END) = 99 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(APGAR5), '[+-]?[0-9]+') THEN TRY_CAST(trim(APGAR5) AS INTEGER) END) END AS apgar5,
           CASE WHEN (CASE WHEN regexp_full_match(trim(PESO), '[+-]?[0-9]+') THEN TRY_CAST(trim(PESO) AS INTEGER) END) = 9999 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(PESO), '[+-]?[0-9]+') THEN TRY_CAST(trim(PESO) AS INTEGER) END) END AS peso,
           (CASE WHEN regexp_full_match(trim(CONSPRENAT), '[+-]?[0-9]+') THEN TRY_CAST(trim(CONSPRENAT) AS INTEGER) END) AS consprenat,
           CASE WHEN (CASE WHEN regexp_full_match(trim(MESPRENAT), '[+-]?[0-9]+') THEN TRY_CAST(trim(MESPRENAT) AS INTEGER) END) > 10 THEN NULL ELSE (CASE WHEN regexp_full_match(trim(MESPRENAT), '[+-]?[0-9]+') THEN TRY_CAST(trim(MESPRENAT) AS INTEGER) END) END AS mesprenat,
           CASE trim(PARTO) WHEN '1' THEN 'vaginal' WHEN '2' THEN 'cesáreo' END AS parto,
           CASE trim(RACACORMAE) WHEN '1' THEN 'branca' WHEN '2' THEN 'preta' WHEN '3' THEN 'amarela' WHEN '4' THEN 'parda' WHEN '5' THEN 'indígena' END AS racacormae,
           CASE trim(RACACOR) WHEN '1' THEN 'branca' WHEN '2' THEN 'preta' WHEN '3' THEN 'amarela' WHEN '4' THEN 'parda' WHEN '5' THEN 'indígena' END AS racacor,
           CASE trim(SEXO) WHEN '1' THEN 'masculino' WHEN 'M' THEN 'masculino' WHEN '2' THEN 'feminino' WHEN 'F' THEN 'feminino' END AS sexo,
           CASE trim(STTRABPART) WHEN '1' THEN 'sim' WHEN '2' THEN 'não' WHEN '3' THEN 'não se aplica' END AS sttrabpart,
           CASE trim(STCESPARTO) WHEN '1' THEN 'sim' WHEN '2' THEN 'não' WHEN '3' THEN 'não se aplica' END AS stcesparto,
           CASE trim(ESTCIVMAE) WHEN '1' THEN 'solteira' WHEN '2' THEN 'casada' WHEN '3' THEN 'viúva' WHEN '4' THEN 'separada judicialmente/divorciada' WHEN '5' THEN 'união estável' END AS estcivmae,
           CASE trim(LOCNASC) WHEN '1' THEN 'hospital' WHEN '2' THEN 'outros estabelecimentos de saúde' WHEN '3' THEN 'domicílio' WHEN '4' THEN 'outros' WHEN '5' THEN 'aldeia indígena' END AS locnasc,
           CASE trim(ESCMAE2010) WHEN '0' THEN 'sem escolaridade' WHEN '1' THEN 'fundamental 1 (1 a 4 série)' WHEN '2' THEN 'fundamental 2 (5 a 8 série)' WHEN '3' THEN 'médio' WHEN '4' THEN 'superior incompleto' WHEN '5' THEN 'superior completo' END AS escmae2010,
           CASE trim(GRAVIDEZ) WHEN '1' THEN 'única' WHEN '2' THEN 'dupla' WHEN '3' THEN 'tripla ou mais' END AS gravidez,
           CASE trim(GESTACAO) WHEN '1' THEN 'menos de 22 semanas' WHEN '2' THEN 'de 22 a 27 semanas' WHEN '3' THEN 'de 28 a 31 semanas' WHEN '4' THEN 'de 32 a 36 semanas' WHEN '5' THEN 'de 37 a 41 semanas' WHEN '6' THEN 'de 42 semanas ou mais' END AS gestacao,
           CASE trim(CONSULTAS) WHEN '1' THEN 'nenhuma' WHEN '2' THEN 'de 1 a 3' WHEN '3' THEN 'de 4 a 6' WHEN '4' THEN '7 e mais' END AS consultas,
           CASE trim(IDANOMAL) WHEN '1' THEN 'sim' WHEN '2' THEN 'não' END AS idanomal,
           trim(GESTACAO) AS g, trim(STTRABPART) AS st, trim(STCESPARTO) AS sc
    FROM cur
),
banded AS (
    SELECT *, CASE WHEN idademae <= 18 THEN 'menor_que_19_anos' WHEN idademae >= 19 AND idademae <= 35 THEN 'de_19_a_35_anos' WHEN idademae >= 36 THEN 'maior_que_35_anos' END AS idade_b,
           CASE WHEN qtdfilvivo >= 0 AND qtdfilvivo <= 0 THEN 'nenhum' WHEN qtdfilvivo >= 1 AND qtdfilvivo <= 3 THEN 'de_1_a_3_filhos' WHEN qtdfilvivo >= 4 THEN 'mais_que_3_filhos' END AS qtdfilvivo_b,
           CASE WHEN qtdgestant >= 0 AND qtdgestant <= 0 THEN 'nenhuma' WHEN qtdgestant >= 1 AND qtdgestant <= 3 THEN 'de_1_a_3_gestacoes' WHEN qtdgestant >= 4 THEN 'mais_que_3_gestacoes' END AS qtdgestant_b,
           CASE WHEN apgar1 <= 3 THEN 'menor_que_4' WHEN apgar1 >= 4 AND apgar1 <= 7 THEN 'de_4_a_7' WHEN apgar1 >= 8 THEN 'maior_que_7' END AS apgar1_b,
           CASE WHEN apgar5 <= 3 THEN 'menor_que_4' WHEN apgar5 >= 4 AND apgar5 <= 7 THEN 'de_4_a_7' WHEN apgar5 >= 8 THEN 'maior_que_7' END AS apgar5_b,
           CASE WHEN peso <= 999 THEN 'menor_que_1000g' WHEN peso >= 1000 AND peso <= 1499 THEN 'de_1000_a_1499g' WHEN peso >= 1500 AND peso <= 2499 THEN 'de_1500_a_2499g' WHEN peso >= 2500 AND peso <= 3999 THEN 'de_2500_a_3999g' WHEN peso >= 4000 THEN 'maior_ou_igual_a_4000g' END AS peso_b,
           CASE WHEN consprenat <= 5 THEN 'menor_que_6_consultas' WHEN consprenat >= 6 THEN 'maior_ou_igual_a_6_consultas' END AS consprenat_b,
           CASE WHEN mesprenat >= 1 AND mesprenat <= 3 THEN 'do_1_ao_3_mes' WHEN mesprenat >= 4 AND mesprenat <= 9 THEN 'do_4_ao_9_mes' END AS mesprenat_b,
           CASE WHEN g IN ('1', '2', '3', '4') THEN
                    CASE WHEN st = '1' OR sc = '1' THEN 'eletivo'
                         WHEN sttrabpart IS NULL AND stcesparto IS NULL THEN NULL
                         ELSE 'espontaneo' END
                WHEN g IN ('5', '6') THEN 'termo' END AS tipo_premat
    FROM clean
)
SELECT ano, codestab, codmunnasc, idade_b AS idade, qtdfilvivo_b AS qtdfilvivo, qtdgestant_b AS qtdgestant,
       apgar1_b AS apgar1, apgar5_b AS apgar5, peso_b AS peso, consprenat_b AS consprenat,
       mesprenat_b AS mesprenat, tipo_premat
FROM banded
