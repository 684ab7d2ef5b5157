"""Source table schemas. Codes are stored as strings to preserve leading zeros."""

RESULT_COLUMNS = {
    "serie": "int",
    "rede": "string",
    "taxa_alfabetizacao": "double",
    "media_portugues": "double",
    **{f"proporcao_aluno_nivel_{level}": "double" for level in range(9)},
}
TARGET_COLUMNS = {
    "rede": "string",
    "taxa_alfabetizacao": "double",
    **{f"meta_alfabetizacao_{year}": "double" for year in range(2024, 2031)},
    "percentual_participacao": "double",
}

# Columns of a delivered CSV file, in positional order.
DELIVERY_COLUMNS = {"ano": "int", "id_municipio": "string", **RESULT_COLUMNS}

_STATE_SCHEMA = "struct<sigla string, nome string, regiao struct<nome string>>"

SOURCE_COLUMNS = {
    "indicador_municipio": {"linha": "bigint", "lote": "int", **DELIVERY_COLUMNS},
    "indicador_uf": {
        "linha": "bigint",
        "ano": "int",
        "sigla_uf": "string",
        **RESULT_COLUMNS,
    },
    "meta_municipio": {
        "linha": "bigint",
        "ano": "int",
        "id_municipio": "string",
        **TARGET_COLUMNS,
        "nivel_alfabetizacao": "string",
    },
    "meta_uf": {
        "linha": "bigint",
        "ano": "int",
        "sigla_uf": "string",
        **TARGET_COLUMNS,
    },
    "meta_nacional": {"linha": "bigint", "ano": "int", **TARGET_COLUMNS},
    "localidades": {
        "id": "string",
        "nome": "string",
        "microrregiao": f"struct<nome string, mesorregiao struct<nome string, uf {_STATE_SCHEMA}>>",
        "regiao_imediata": f"struct<nome string, regiao_intermediaria struct<nome string, uf {_STATE_SCHEMA}>>",
    },
    "agregados": {"id_resposta": "bigint", "variavel": "string", "corpo": "string"},
    "remessas": {"nome_arquivo": "string", "conteudo": "string"},
    "escores": {
        "id_escore": "bigint",
        "modelo": "string",
        "id_municipio": "string",
        "probabilidade": "double",
        "taxa_observada": "double",
        "pontuado_em": "timestamp_ntz",
    },
    "decisoes": {
        "id_decisao": "bigint",
        "agente": "string",
        "id_municipio": "string",
        "perfil": "bigint",
        "id_intervencao": "bigint",
        "recompensa": "double",
        "decidido_em": "timestamp_ntz",
        "registrado_em": "timestamp_ntz",
    },
    "estados": {"codigo_uf": "string", "sigla_uf": "string", "regiao": "string"},
    "intervencoes": {
        "id_intervencao": "bigint",
        "nome": "string",
        "custo_relativo": "double",
    },
}


def as_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
