"""Small builders for hand-made test rows."""

from __future__ import annotations

import datetime as dt
import importlib
import pkgutil

from farelake import plans
from farelake.sources.bronze import DOCUMENT_SCHEMA

UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def element(origin="LHR", destination="CDG", date="2023-07-14", currency="EUR", one_way=True,
            amounts=("62.50", "161.00", "275.25", "410.00")):
    metrics = None if amounts is None else [{"amount": a, "quartileRanking": None} for a in amounts]
    return {"type": "itinerary-price-metric",
            "origin": None if origin is None else {"iataCode": origin},
            "destination": None if destination is None else {"iataCode": destination},
            "departureDate": date, "transportType": "AIRCRAFT", "currencyCode": currency, "oneWay": one_way,
            "priceMetrics": metrics}


def document(doc_id, data, route="LHR-CDG", fetched=ts(2023, 6, 1, 12), landed=None, year=2023, month=7,
             request_id=1, page=1, errors=None):
    return {"doc_id": doc_id, "request_id": request_id, "page": page, "year": year, "route": route, "month": month,
            "fetched_at": fetched, "landed_at": landed or fetched + dt.timedelta(minutes=5),
            "meta": None if data is None else {"count": len(data), "links": {"self": "x"}},
            "data": data, "errors": errors}


def documents_df(spark, docs):
    return spark.createDataFrame(docs, DOCUMENT_SCHEMA)


def report(name: str):
    """The report function called ``name`` in one of the plan modules."""
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"farelake.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
