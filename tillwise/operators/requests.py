"""Validate the JSON ``body`` of each scoring request and route it by ``endpoint``."""

from pyspark.sql import DataFrame

from tillwise.bundle import FEATURES, Bundle
from tillwise.functions.geometry import nearest_cluster, standardized
from tillwise.functions.sql import (
    columns,
    literal,
    struct,
    with_columns,
    with_columns_evaluated_once,
)
from tillwise.functions.values import is_finite, parse_number
from tillwise.operators.records import with_json_object
from tillwise.operators.scoring import RESPONSES, SERVICES, with_responses

PREDICTION = "prediction"
QUARANTINE = "quarantine"
REJECT_REASONS = ("bad_body", "bad_quantity", "bad_price")

# Maps each cluster-only endpoint to its model name. None selects the best model.
PREDICTION_ENDPOINTS = {
    "/predict/model1": "model_1",
    "/predict/model2": "model_2",
    "/predict/model3": "model_3",
    "/predict/best": None,
}
IS_PREDICTION_REQUEST = f"endpoint IN ({', '.join(map(literal, PREDICTION_ENDPOINTS))})"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``quantity``, ``price`` and ``purchase_value``, or a ``reject_reason`` if invalid.

    A value may be a number, a boolean or a decimal string, and must be finite.
    """
    body_schema = "struct<quantity: string, price: string>"
    parsed_df = with_json_object(requests, "body", body_schema, "_given")
    numeric_df = with_columns_evaluated_once(
        parsed_df, **{f"_{name}": _parse_request_number(name) for name in FEATURES}
    )
    reason_sql = f"""CASE
        WHEN _given IS NULL THEN 'bad_body'
        WHEN {is_finite("_quantity")} IS NOT TRUE THEN 'bad_quantity'
        WHEN {is_finite("_price")} IS NOT TRUE THEN 'bad_price' END"""
    return with_columns(
        with_columns(numeric_df, reject_reason=reason_sql),
        quantity="IF(reject_reason IS NULL, _quantity, NULL)",
        price="IF(reject_reason IS NULL, _price, NULL)",
        purchase_value="IF(reject_reason IS NULL, _quantity * _price, NULL)",
    ).drop("_given", "_quantity", "_price")


def _parse_request_number(key: str) -> str:
    # As strings, true and "true" are indistinguishable, so reparse those bodies as booleans.
    boolean_sql = f"double(from_json(body, '{key} boolean').{key})"
    return f"IF(_given.{key} IN ('true', 'false'), {boolean_sql}, {parse_number(f'_given.{key}')})"


def with_prediction(validated_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the cluster ``prediction`` from the endpoint's model, or null for other endpoints."""
    branches = []
    for endpoint, model_name in PREDICTION_ENDPOINTS.items():
        model = bundle.best if model_name is None else bundle.model(model_name)
        response = struct(
            model=literal(model.name),
            cluster=nearest_cluster(model),
            input=struct(*FEATURES),
            silhouette_score=f"double({literal(model.score)})",
        )
        branches.append(f"WHEN {literal(endpoint)} THEN {response}")
    standardized_df = with_columns(validated_df, **standardized(bundle.scaler))
    predicted_df = with_columns(
        standardized_df, prediction=f"CASE endpoint {' '.join(branches)} END"
    )
    return predicted_df.drop("z_quantity", "z_price")


def answer_requests(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Return one row per request with its response, ``status`` and ``route``.

    The route names the only populated response column. A request whose status is not 'ok' is
    routed to 'quarantine' and keeps its ``body`` instead.
    """
    service_branches = " ".join(
        f"WHEN endpoint = '{s.endpoint}' THEN '{s.name}'" for s in SERVICES
    )
    service_sql = (
        f"CASE {service_branches} WHEN {IS_PREDICTION_REQUEST} THEN '{PREDICTION}' END"
    )
    routed_df = with_columns(
        validate_requests(requests),
        status=f"IF({service_sql} IS NULL, 'unknown_endpoint', coalesce(reject_reason, 'ok'))",
        route=f"coalesce(IF(reject_reason IS NULL, {service_sql}, NULL), '{QUARANTINE}')",
    )
    responses = {
        name: f"IF(route = '{name}', {name}, NULL)" for name in (*RESPONSES, PREDICTION)
    }
    return with_prediction(with_responses(routed_df, bundle), bundle).select(
        *(name for name in requests.columns if name != "body"),
        "status",
        *columns(**responses, body=f"IF(route = '{QUARANTINE}', body, NULL)"),
        "route",
    )
