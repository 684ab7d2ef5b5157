"""Small synthetic source tables covering edge cases: ties, skewed keys, NaN and invalid codes."""

import json
import math
import random
from datetime import datetime, timedelta

from tests.helpers import SourceTables

STATES = {
    "01": ("AA", "Norte"),
    "02": ("BB", "Norte"),
    "03": ("CC", "Sul"),
    "04": ("DD", "Ilhas"),
}
CAPITAL_CODE = "0100000"
MUNICIPALITY_CODES = [
    f"{state}{number:05d}" for state in ("01", "02", "03", "99") for number in range(16)
] + ["0400000"]
INVALID_CODES = [None, "", "010000", " 0100001", "01abcde"]
EDGE_CASE_NUMBERS = [None, math.nan, -1.0, 100.004, 100.01, -0.004, 999.0]


class _RandomDataGenerator(random.Random):
    def spoiled(self, value, replacements, probability=0.06):
        return self.choice(replacements) if self.random() < probability else value

    def code(self) -> str | None:
        return self.spoiled(
            self.spoiled(self.choice(MUNICIPALITY_CODES), [CAPITAL_CODE], 1 / 3),
            INVALID_CODES,
        )

    def rate(self) -> float | None:
        return self.spoiled(
            self.spoiled(round(self.uniform(5, 100), 3), [60.0, 100.0, 45.5], 0.2),
            EDGE_CASE_NUMBERS,
        )

    def year(self, *years: int) -> int | None:
        return self.spoiled(self.choice(years), [None, 2019, 2031])

    def moment(self) -> datetime:
        return datetime(2024, 1, 1) + timedelta(hours=self.randrange(30))

    def targets(self) -> dict:
        interim_targets = {
            f"meta_alfabetizacao_{year}": self.rate() for year in (2024, 2025)
        }
        final_target = self.spoiled(80.0, [None, math.nan])
        return interim_targets | {
            "meta_alfabetizacao_2030": final_target,
            "taxa_alfabetizacao": self.rate(),
        }


def _generate_results(rng: _RandomDataGenerator) -> list[dict]:
    return [
        {
            "linha": line_number,
            "lote": rng.randint(1, 3),
            "ano": rng.year(
                2020,
                2021,
                2022,
                2023,
                2023,
                2023,
                2024,
                2024,
                rng.spoiled(2024, [2026, 2030], 0.2),
            ),
            "id_municipio": rng.code(),
            "serie": rng.spoiled(2, [None, 3]),
            "rede": rng.spoiled(rng.choice("333325"), [None, "", "03", "3 "]),
            "taxa_alfabetizacao": rng.spoiled(rng.rate(), [math.inf], 0.01),
            "media_portugues": rng.spoiled(rng.uniform(700, 800), [None, math.nan]),
        }
        for line_number in rng.sample(range(10_000), 2400)
    ]


def _generate_register(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for code in MUNICIPALITY_CODES:
        if code[:2] in STATES:
            abbreviation, region = STATES[code[:2]]
            state = {
                "sigla": abbreviation,
                "nome": abbreviation * 2,
                "regiao": rng.spoiled({"nome": region}, [None]),
            }
            microregion = {
                "nome": "m",
                "mesorregiao": rng.spoiled(
                    {"nome": "M", "uf": state}, [None, {"nome": "M"}], 0.2
                ),
            }
            immediate_region = rng.spoiled(
                {"nome": "i", "regiao_intermediaria": {"nome": "I", "uf": state}},
                [None],
                0.3,
            )
            rows.append(
                {
                    "id": code,
                    "nome": f' São "{code}",\n',
                    "microrregiao": microregion,
                    "regiao_imediata": immediate_region,
                }
            )
    return rows


def _generate_responses(rng: _RandomDataGenerator) -> list[dict]:
    upper_bounds = {
        "populacao": 40,
        "area": 900,
        "densidade": 50,
        "alfabetizacao_15mais": 100,
        "pib": 900_000,
        "outra": 9,
    }
    rows = []
    for variable, upper_bound in [*upper_bounds.items()] * 2:
        series = []
        for code in rng.sample([*MUNICIPALITY_CODES, "", " x,\n"], 55):
            value = rng.randrange(upper_bound) * (
                2500 if variable == "populacao" else 1
            )
            raw_value = rng.spoiled(
                str(value), ["-", "X", "1e3", "-3.5", "7\n", None], 0.1
            )
            series.append(
                {
                    "localidade": {"id": code},
                    "serie": rng.spoiled({"2022": raw_value, "2010": "1"}, [{}]),
                }
            )
        body = json.dumps(
            [{"resultados": [{"series": series[:20]}, {}, {"series": series[15:]}]}, {}]
        )
        rows += [
            {"variavel": variable, "corpo": payload}
            for payload in (body[:-3], None, "[]", "<html>", body)
        ]
    return [row | {"id_resposta": response_id} for response_id, row in enumerate(rows)]


def _generate_scores(rng: _RandomDataGenerator) -> list[dict]:
    samplers = {
        "linear": lambda: (
            rng.spoiled(rng.random(), [0.0, 1.0, None, math.nan, 73.5], 0.1),
            rng.rate(),
        ),
        "steps": lambda: (
            rng.choice([0.07, 0.25, 0.29, 0.5, 0.57, 0.75, 0.9, 0.9, 0.9, 0.95]),
            rng.rate(),
        ),
        "constant": lambda: (0.5, rng.rate()),
        "only failures": lambda: (rng.random(), 10.0),
        "no outcomes": lambda: (rng.random(), None),
        None: lambda: (0.5, 70.0),
    }
    rows = []
    for score_id in range(600):
        model = rng.choice([*samplers, "linear"])
        probability, outcome = samplers[model]()
        row = {
            "id_escore": score_id,
            "modelo": model,
            "id_municipio": rng.code(),
            "pontuado_em": rng.moment(),
        }
        rows.append(row | {"probabilidade": probability, "taxa_observada": outcome})
    return [
        *rows,
        rows[0]
        | {"id_escore": -1, "modelo": "", "probabilidade": 0.3, "taxa_observada": 60.0},
    ]


def _generate_decisions(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for decision_id in range(500):
        profile = rng.spoiled(rng.choice([0, 0, 1, 2]), [None, -4, 8], 0.03)
        reward = {2: 1.5, 8: None}.get(profile, round(rng.gauss(0.5, 2), 4))
        rows.append(
            {
                "id_decisao": decision_id,
                "agente": rng.choice(["UCB", "ucb", "Épsilon"]),
                "id_municipio": rng.code(),
                "perfil": profile,
                "id_intervencao": rng.spoiled(rng.randint(1, 3), [9]),
                "recompensa": rng.spoiled(reward, [None, math.nan, -math.inf]),
                "decidido_em": rng.moment(),
                "registrado_em": rng.moment(),
            }
        )
    null_reward_row = rows[0] | {
        "id_decisao": -1,
        "id_municipio": "0400001",
        "perfil": 8,
        "recompensa": None,
    }
    return [*rows, null_reward_row, *[rows[1]] * 250, *rows[:30]]


def fill(sources: SourceTables) -> None:
    rng = _RandomDataGenerator(7)
    edge_case_levels = [None, "", "05", "ND", "note"]
    states = ["AA", "BB", "aa", "AA ", None]
    tables = {
        "indicador_municipio": _generate_results(rng),
        "meta_municipio": [
            {
                "ano": rng.year(2023, 2024),
                "id_municipio": rng.spoiled(
                    rng.choice(MUNICIPALITY_CODES), INVALID_CODES
                ),
                "rede": rng.spoiled("Municipal", [None, "MUNICIPAL"]),
                "nivel_alfabetizacao": rng.spoiled(
                    rng.choice("123"), edge_case_levels, 0.1
                ),
                "percentual_participacao": rng.rate(),
                **rng.targets(),
            }
            for _ in range(260)
        ],
        "indicador_uf": [
            {
                "ano": rng.year(2023, 2024),
                "sigla_uf": rng.choice(states),
                "serie": rng.spoiled(2, [None, 3], 0.2),
                "rede": rng.choice("335"),
                "taxa_alfabetizacao": rng.spoiled(
                    float(rng.randrange(0, 100, 4)), EDGE_CASE_NUMBERS
                ),
            }
            for _ in range(60)
        ],
        "meta_uf": [
            {
                "ano": rng.year(2020, 2023, 2029),
                "sigla_uf": rng.choice(states),
                **rng.targets(),
            }
            for _ in range(30)
        ],
        "meta_nacional": [
            {"ano": rng.year(*range(2020, 2027)), **rng.targets()} for _ in range(14)
        ],
        "localidades": _generate_register(rng),
        "agregados": _generate_responses(rng),
        "remessas": [
            {
                "nome_arquivo": "one.csv",
                "conteudo": 'h\r\n2025,"01,""x",2,03,"61,5",7e2\r\n\r\n2024\n,1',
            }
        ],
        "escores": _generate_scores(rng),
        "decisoes": _generate_decisions(rng),
        "estados": [
            {"codigo_uf": code, "sigla_uf": name, "regiao": region}
            for code, (name, region) in STATES.items()
        ],
        "intervencoes": [
            {
                "id_intervencao": intervention_id,
                "nome": f"aid {intervention_id}",
                "custo_relativo": cost,
            }
            for intervention_id, cost in [(3, 0.0), (1, 125.0), (2, 62.5)]
        ],
    }
    for name, rows in tables.items():
        sources.write(name, rows[::2], part=0)
        sources.write(name, rows[1::2], part=1)
