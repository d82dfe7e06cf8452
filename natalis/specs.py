"""Field lists, codebooks, bands and panel layout of the birth registry, as data.

Everything the cleaning and counting operators need to know about the registry's
coding lives here, so that the operators themselves only take specs as arguments.
"""

from __future__ import annotations

# The 24 raw fields of a delivered birth file, in delivery order.
RAW_BIRTH_FIELDS = [
    "CODESTAB", "CODMUNNASC", "CODMUNRES", "LOCNASC", "IDADEMAE", "ESTCIVMAE",
    "ESCMAE2010", "QTDFILVIVO", "QTDGESTANT", "GESTACAO", "GRAVIDEZ", "PARTO",
    "CONSULTAS", "SEXO", "RACACOR", "APGAR1", "APGAR5", "PESO", "IDANOMAL",
    "CONSPRENAT", "MESPRENAT", "STTRABPART", "STCESPARTO", "RACACORMAE",
]

# Raw fields that hold whole numbers.
NUMERIC_BIRTH_FIELDS = [
    "IDADEMAE", "QTDFILVIVO", "QTDGESTANT", "APGAR1", "APGAR5", "PESO",
    "CONSPRENAT", "MESPRENAT",
]

# "Unknown" sentinels that become NULL, per numeric field.
SENTINELS = {"APGAR1": [99], "APGAR5": [99], "IDADEMAE": [99], "PESO": [9999]}

# Largest plausible value per numeric field; anything above becomes NULL.
UPPER_BOUNDS = {"QTDFILVIVO": 10, "QTDGESTANT": 15, "MESPRENAT": 10}

_RACE = {"1": "branca", "2": "preta", "3": "amarela", "4": "parda", "5": "indígena"}
_YES_NO_NA = {"1": "sim", "2": "não", "3": "não se aplica"}

# Codebooks of the thirteen coded fields: raw code -> label. Codes compare as
# trimmed text; any code not listed (9 included) decodes to NULL.
CODEBOOKS: dict[str, dict[str, str]] = {
    "PARTO": {"1": "vaginal", "2": "cesáreo"},
    "RACACORMAE": dict(_RACE),
    "RACACOR": dict(_RACE),
    "SEXO": {"1": "masculino", "M": "masculino", "2": "feminino", "F": "feminino"},
    "STTRABPART": dict(_YES_NO_NA),
    "STCESPARTO": dict(_YES_NO_NA),
    "ESTCIVMAE": {
        "1": "solteira", "2": "casada", "3": "viúva",
        "4": "separada judicialmente/divorciada", "5": "união estável",
    },
    "LOCNASC": {
        "1": "hospital", "2": "outros estabelecimentos de saúde", "3": "domicílio",
        "4": "outros", "5": "aldeia indígena",
    },
    "ESCMAE2010": {
        "0": "sem escolaridade", "1": "fundamental 1 (1 a 4 série)",
        "2": "fundamental 2 (5 a 8 série)", "3": "médio", "4": "superior incompleto",
        "5": "superior completo",
    },
    "GRAVIDEZ": {"1": "única", "2": "dupla", "3": "tripla ou mais"},
    "GESTACAO": {
        "1": "menos de 22 semanas", "2": "de 22 a 27 semanas", "3": "de 28 a 31 semanas",
        "4": "de 32 a 36 semanas", "5": "de 37 a 41 semanas", "6": "de 42 semanas ou mais",
    },
    "CONSULTAS": {"1": "nenhuma", "2": "de 1 a 3", "3": "de 4 a 6", "4": "7 e mais"},
    "IDANOMAL": {"1": "sim", "2": "não"},
}

# Bands of the numeric fields: output column -> (cleaned input column, bands).
# Each band is (label, low, high), both ends inclusive, None meaning open.
BANDS: dict[str, tuple[str, list[tuple[str, int | None, int | None]]]] = {
    "idade": ("idademae", [
        ("menor_que_19_anos", None, 18), ("de_19_a_35_anos", 19, 35),
        ("maior_que_35_anos", 36, None)]),
    "qtdfilvivo": ("qtdfilvivo", [
        ("nenhum", 0, 0), ("de_1_a_3_filhos", 1, 3), ("mais_que_3_filhos", 4, None)]),
    "qtdgestant": ("qtdgestant", [
        ("nenhuma", 0, 0), ("de_1_a_3_gestacoes", 1, 3), ("mais_que_3_gestacoes", 4, None)]),
    "apgar1": ("apgar1", [
        ("menor_que_4", None, 3), ("de_4_a_7", 4, 7), ("maior_que_7", 8, None)]),
    "apgar5": ("apgar5", [
        ("menor_que_4", None, 3), ("de_4_a_7", 4, 7), ("maior_que_7", 8, None)]),
    "peso": ("peso", [
        ("menor_que_1000g", None, 999), ("de_1000_a_1499g", 1000, 1499),
        ("de_1500_a_2499g", 1500, 2499), ("de_2500_a_3999g", 2500, 3999),
        ("maior_ou_igual_a_4000g", 4000, None)]),
    "consprenat": ("consprenat", [
        ("menor_que_6_consultas", None, 5), ("maior_ou_igual_a_6_consultas", 6, None)]),
    "mesprenat": ("mesprenat", [("do_1_ao_3_mes", 1, 3), ("do_4_ao_9_mes", 4, 9)]),
}

# Preterm type: gestation codes that are preterm and term, and the code that marks
# induced labour or a caesarean before labour as "yes".
PRETERM_GESTATION_CODES = ["1", "2", "3", "4"]
TERM_GESTATION_CODES = ["5", "6"]
FLAG_YES_CODE = "1"
PRETERM_TYPES = ["eletivo", "espontaneo", "termo"]

# Variables counted per facility-year in long form: decoded and banded.
DECODED_COUNT_VARIABLES = [
    "parto", "sexo", "gravidez", "locnasc", "escmae2010", "estcivmae", "racacor",
    "racacormae", "gestacao",
]
BANDED_COUNT_VARIABLES = [
    "idade", "qtdfilvivo", "qtdgestant", "apgar1", "apgar5", "peso", "consprenat",
    "mesprenat", "tipo_premat",
]

# Variables left out of the correlation screen's exposures.
SCREEN_EXCLUDED_VARIABLES = ["peso", "gestacao", "tipo_premat"]

# The facility registry's 21 cells, in delivery order, and their target types.
REGISTRY_COLUMNS = [
    "UF", "mun_adotado", "municipio_estabelecimento", "cod_mun", "CNES", "pf_pj", "IR",
    "def_retencao", "def_atividade", "def_tp_prest", "vinc_sus", "salas_pre_parto",
    "salas_parto_normal", "salas_curetagem", "salas_cirurgia", "centrobs",
    "leitos_recup", "leitos_prepartos", "ano_competen", "mes_competen", "cont",
]
REGISTRY_INT_COLUMNS = [
    "vinc_sus", "salas_pre_parto", "salas_parto_normal", "salas_curetagem",
    "salas_cirurgia", "centrobs", "leitos_recup", "leitos_prepartos", "ano_competen",
    "mes_competen",
]
REGISTRY_LONG_COLUMNS = ["cont"]

# Rural/urban classes of the geographic table, collapsed to three ordered levels.
GEO_CLASS_LEVELS = {
    "Urbano": "Urbano",
    "Intermediário Adjacente": "Inter.",
    "Intermediário Remoto": "Inter.",
    "Rural Adjacente": "Rural",
    "Rural Remoto": "Rural",
}
GEO_CLASS_ORDER = ["Rural", "Inter.", "Urbano"]

# Years covered by the registry extract.
YEARS = list(range(2014, 2021))

# The year the study clusters.
STUDY_YEAR = 2020

# Clustering features: (raw feature column, standardised column).
FEATURES = [
    ("n_cnes", "z_n_cnes"),
    ("share_espontaneo", "z_espontaneo"),
    ("share_eletivo", "z_eletivo"),
    ("share_consprenat_menor_6", "z_consprenat_menor_6"),
    ("gini", "z_gini"),
    ("idhm", "z_idhm"),
]
Z_COLUMNS = [z for _, z in FEATURES]
RAW_FEATURES = [f for f, _ in FEATURES]

# Variables profiled per cluster (n_cnes is left out of the profiles and the tree).
PROFILE_VARIABLES = [
    "share_espontaneo", "share_eletivo", "share_consprenat_menor_6", "gini", "idhm",
]

# Wide panel layout: prefix -> (source column, [(suffix, levels counted)]).
# Levels name the labels of clean_births/classify_births that each column counts;
# several labels may be pooled into one column.
PANEL_COUNTS: dict[str, tuple[str, list[tuple[str, list[str]]]]] = {
    "apgar1": ("apgar1", [("menor_que_4", ["menor_que_4"]), ("de_4_a_7", ["de_4_a_7"]),
                          ("maior_que_7", ["maior_que_7"])]),
    "apgar5": ("apgar5", [("menor_que_4", ["menor_que_4"]), ("de_4_a_7", ["de_4_a_7"]),
                          ("maior_que_7", ["maior_que_7"])]),
    "consprenat": ("consprenat", [
        ("menor_que_6_consultas", ["menor_que_6_consultas"]),
        ("maior_ou_igual_a_6_consultas", ["maior_ou_igual_a_6_consultas"])]),
    "escmae2010": ("escmae2010", [
        ("sem_escolaridade", ["sem escolaridade"]),
        ("fundamental_1_1_a_4_serie", ["fundamental 1 (1 a 4 série)"]),
        ("fundamental_2_5_a_8_serie", ["fundamental 2 (5 a 8 série)"]),
        ("medio", ["médio"]),
        ("superior_incompleto", ["superior incompleto"]),
        ("superior_completo", ["superior completo"])]),
    "estcivmae": ("estcivmae", [
        ("casada_uniao_estavel", ["casada", "união estável"]),
        ("outros", ["solteira", "viúva", "separada judicialmente/divorciada"])]),
    "gestacao": ("gestacao", [
        ("menos_de_22_semanas", ["menos de 22 semanas"]),
        ("de_22_a_27_semanas", ["de 22 a 27 semanas"]),
        ("de_28_a_31_semanas", ["de 28 a 31 semanas"]),
        ("de_32_a_36_semanas", ["de 32 a 36 semanas"]),
        ("de_37_a_41_semanas", ["de 37 a 41 semanas"]),
        ("de_42_semanas_ou_mais", ["de 42 semanas ou mais"])]),
    "gravidez": ("gravidez", [("unica", ["única"]), ("multipla", ["dupla", "tripla ou mais"])]),
    "idade": ("idade", [("menor_que_19_anos", ["menor_que_19_anos"]),
                        ("de_19_a_35_anos", ["de_19_a_35_anos"]),
                        ("maior_que_35_anos", ["maior_que_35_anos"])]),
    "locnasc": ("locnasc", [
        ("hospital", ["hospital"]),
        ("outros_estabelecimentos_de_saude", ["outros estabelecimentos de saúde"])]),
    "mesprenat": ("mesprenat", [("do_1_ao_3_mes", ["do_1_ao_3_mes"]),
                                ("do_4_ao_9_mes", ["do_4_ao_9_mes"])]),
    "parto": ("parto", [("cesareo", ["cesáreo"]), ("vaginal", ["vaginal"])]),
    "peso": ("peso", [(lbl, [lbl]) for lbl, _, _ in BANDS["peso"][1]]),
    "qtdfilvivo": ("qtdfilvivo", [("nenhum", ["nenhum"]),
                                  ("de_1_a_3_filhos", ["de_1_a_3_filhos"]),
                                  ("mais_que_3_filhos", ["mais_que_3_filhos"])]),
    "qtdgestant": ("qtdgestant", [("nenhuma", ["nenhuma"]),
                                  ("de_1_a_3_gestacoes", ["de_1_a_3_gestacoes"]),
                                  ("mais_que_3_gestacoes", ["mais_que_3_gestacoes"])]),
    "racacor": ("racacor", [("branca_amarela", ["branca", "amarela"]),
                            ("preta_parda", ["preta", "parda"]),
                            ("indigena", ["indígena"])]),
    "racacormae": ("racacormae", [("branca_amarela", ["branca", "amarela"]),
                                  ("preta_parda", ["preta", "parda"]),
                                  ("indigena", ["indígena"])]),
    "sexo": ("sexo", [("feminino", ["feminino"]), ("masculino", ["masculino"])]),
    "tipopremat": ("tipo_premat", [("eletivo", ["eletivo"]), ("espontaneo", ["espontaneo"]),
                                   ("termo", ["termo"])]),
}
