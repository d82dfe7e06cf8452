-- Rows of each year's latest load with the raw fields unchanged.
WITH newest AS (
    SELECT ano, max(loaded_at) AS loaded_at FROM birth_records GROUP BY ano
),
cur AS (
    SELECT b.* FROM birth_records b JOIN newest n ON b.ano = n.ano AND b.loaded_at = n.loaded_at
)
SELECT ano, source_file, CODESTAB, CODMUNNASC, CODMUNRES, LOCNASC, IDADEMAE, ESTCIVMAE, ESCMAE2010, QTDFILVIVO, QTDGESTANT, GESTACAO, GRAVIDEZ, PARTO, CONSULTAS, SEXO, RACACOR, APGAR1, APGAR5, PESO, IDANOMAL, CONSPRENAT, MESPRENAT, STTRABPART, STCESPARTO, RACACORMAE FROM cur
