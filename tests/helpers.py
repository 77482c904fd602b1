"""Builders of small response logs for tests."""

from __future__ import annotations

import datetime as dt
import json

from gridlens.sources import schemas

_URLS = {
    "balance_response": ("balance_electrico", "https://api.example.test/datos/balance/balance-electrico"),
    "generation_response": ("estructura_generacion",
                            "https://api.example.test/datos/generacion/estructura-generacion"),
    "market_response": ("componentes_precio_cierre",
                        "https://api.example.test/datos/mercados/componentes-precio-cierre"),
}


def log_row(log: str, request_id: str, loaded_at: dt.datetime, body, *, status=200, error=None,
            time_trunc="month", start="2024-01-01T00:00", end="2024-03-31T23:59", geo_id="6601"):
    endpoint, url = _URLS[log]
    raw = body if (body is None or isinstance(body, str)) else json.dumps(body, ensure_ascii=False)
    row = {"request_id": request_id, "loaded_at": loaded_at, "source_url": url,
           "endpoint_name": endpoint, "geo_id": geo_id, "time_trunc": time_trunc,
           "start_date": start, "end_date": end, "http_status_code": status,
           "error_message": error, "raw_json": raw}
    return tuple(row[f] for f in schemas.RESPONSE_LOGS[log].fieldNames())


def write_log(spark, folder, log: str, rows) -> str:
    path = f"{folder}/{log}.parquet"
    spark.createDataFrame(rows, schemas.nullable(schemas.RESPONSE_LOGS[log])) \
        .coalesce(1).write.parquet(path)
    return path


def write_regions(spark, folder, rows) -> str:
    path = f"{folder}/geo_regions.parquet"
    spark.createDataFrame(rows, schemas.nullable(schemas.GEO_REGIONS)).coalesce(1).write.parquet(path)
    return path


def month_points(values: dict[str, float], offset="+01:00"):
    return [{"datetime": f"{m}T00:00:00.000{offset}", "value": v, "percentage": None}
            for m, v in values.items()]
