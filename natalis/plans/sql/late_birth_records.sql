-- Rows added and removed by each reloaded year's latest load.
WITH loads AS (
    SELECT ano, loaded_at, row_number() OVER (PARTITION BY ano ORDER BY loaded_at DESC) AS r
    FROM (SELECT DISTINCT ano, loaded_at FROM birth_records)
),
reloaded AS (SELECT ano FROM loads GROUP BY ano HAVING max(r) >= 2),
tagged AS (
    SELECT b.*, l.r FROM birth_records b JOIN loads l ON b.ano = l.ano AND b.loaded_at = l.loaded_at
    WHERE l.r <= 2 AND b.ano IN (SELECT ano FROM reloaded)
),
per AS (
    SELECT ano, count_if(r = 1) AS c_latest, count_if(r = 2) AS c_previous
    FROM tagged
    GROUP BY ano, CODESTAB, CODMUNNASC, CODMUNRES, LOCNASC, IDADEMAE, ESTCIVMAE, ESCMAE2010, QTDFILVIVO,
             QTDGESTANT, GESTACAO, GRAVIDEZ, PARTO, CONSULTAS, SEXO, RACACOR, APGAR1, APGAR5, PESO, IDANOMAL,
             CONSPRENAT, MESPRENAT, STTRABPART, STCESPARTO, RACACORMAE
)
SELECT ano, sum(c_previous)::BIGINT AS n_previous, sum(c_latest)::BIGINT AS n_latest,
       sum(greatest(c_latest - c_previous, 0))::BIGINT AS n_only_latest,
       sum(greatest(c_previous - c_latest, 0))::BIGINT AS n_only_previous
FROM per GROUP BY ano
