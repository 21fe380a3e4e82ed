"""The preparation jobs that use no random sampling, in DuckDB SQL."""

from cardwatch.plans.common_sql import distance_km

ENRICH_CARDS = f"""
    SELECT seq, paid.card_id, paid.user_id, cards.card_id IS NOT NULL AS known_card, cards.user_id AS owner_id,
        home_latitude, home_longitude, cards.spending_limit AS card_limit,
        {distance_km("location.", "home_")} AS home_distance_km
    FROM card_transactions paid LEFT JOIN cards ON cards.card_id = paid.card_id"""

HAVERSINE_KM = f"SELECT seq, home_distance_km FROM ({ENRICH_CARDS})"

NORMALIZE_COORDINATES = """
    SELECT seq, CASE WHEN abs(lat) > 89.9 THEN sign(lat) * 89.9::DOUBLE ELSE lat END AS latitude,
        CASE WHEN abs(lon) > 180 THEN lon - 360 * floor((lon + 180) / 360) ELSE lon END AS longitude,
        (abs(lat) > 89.9 OR abs(lon) > 180) IS TRUE AS changed
    FROM (
        SELECT seq, CASE WHEN isfinite(location.latitude) THEN location.latitude END AS lat,
            CASE WHEN isfinite(location.longitude) THEN location.longitude END AS lon
        FROM card_transactions)"""
