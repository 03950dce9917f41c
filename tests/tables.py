"""Small raw tables written as Parquet, as the jobs read them."""

import datetime as dt

from touchcredit.sources import schemas

LOADED = dt.datetime(2023, 9, 2, 0, 0, 0)


def session(sid, user, date, time, channel, holder=0, closer=0, impression=0, loaded=LOADED):
    return (sid, user, date, time, channel, holder, closer, impression, loaded)


def order(cid, user, date, time, revenue, loaded=LOADED):
    return (cid, user, date, time, revenue, loaded)


def cost(sid, value, loaded=LOADED):
    return (sid, value, loaded)


def write_tables(spark, folder, sessions=(), conversions=(), costs=(), credit=(), responses=()):
    data = {
        "session_sources": sessions, "conversions": conversions, "session_costs": costs,
        "attribution_customer_journey": credit, "scorer_responses": responses,
    }
    for name, rows in data.items():
        spark.createDataFrame(list(rows), schemas.RAW_TABLES[name]).coalesce(1) \
             .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


# A weekend at a made-up garden shop.  Ana looks around on Saturday, buys on Sunday morning, comes back and
# buys again in the evening.  Ben only looks.  Cleo buys without any recorded session.
SHOP_SESSIONS = [
    session("ana-mail", "ana", "2026-04-11", "08:15:00", "Newsletter", holder=1),
    session("ana-prices", "ana", "2026-04-11", "19:40:00", "Price Comparison", closer=1, impression=1),
    session("ana-return", "ana", "2026-04-12", "09:30:00", "Direct"),
    session("ben-prices", "ben", "2026-04-12", "07:00:00", "Price Comparison"),
]
SHOP_ORDERS = [
    order("tulips", "ana", "2026-04-12", "09:00:00", 60.0),
    order("spade", "ana", "2026-04-12", "18:00:00", 90.0),
    order("seeds", "cleo", "2026-04-12", "18:30:00", 12.0),
]
SHOP_COSTS = [cost("ana-prices", 2.0), cost("ben-prices", 3.0)]
