"""One function per report: ``report(spark, tables) -> DataFrame``.

``tables`` is a folder holding ``restaurants``, ``receipts``, ``weather`` and
``profile_feed`` as Parquet.  Each function reads only the columns its report
needs, so the scans prune columns and receive the pushed filters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from thermotill.functions.sql import register_sql_functions
from thermotill.functions.sqltext import items_sql
from thermotill.operators import arrivals, demand, enrich, forecast, geohash, places, profile, quality, revenue, sampling, spatial, trends, weather
from thermotill.plans.jobs import export_partitioned, read_partitioned
from thermotill.sources.scratch import scratch_dir
from thermotill.sources.tables import read_table


def _receipts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "receipts")


def _weather(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "weather")


def _restaurants(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "restaurants")


def batch_order_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The 2022 daily order profile per restaurant and matching temperature."""
    return profile.order_profile(_receipts(spark, tables), _weather(spark, tables))


def flagship_join_key_load(spark: SparkSession, tables: str) -> DataFrame:
    """Per cell and 2022 day, the receipts, readings and pairs the order-profile join forms."""
    return profile.join_key_load(_receipts(spark, tables), _weather(spark, tables))


def warm_day_promo_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The 2022 order profile with the cold-drinks promotion flag."""
    return profile.warm_day_promo_profile(_receipts(spark, tables), _weather(spark, tables))


def enriched_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """Every 2022 receipt paired with the same-day readings of its cell above 0 degrees C."""
    return enrich.enrich_receipts(_receipts(spark, tables), _weather(spark, tables))


def receipt_order_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Every receipt with its item estimate, discounted cost and size class."""
    return enrich.receipt_order_metrics(_receipts(spark, tables))


def geohash_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Every restaurant with its geohash at precisions 3, 4 and 5."""
    return geohash.geohash_cells(_restaurants(spark, tables))


def _exported(spark: SparkSession, rows: DataFrame, gather: bool = True) -> DataFrame:
    """Write rows as Parquet partitioned by country and city, and read them back."""
    path = f"{scratch_dir(spark, 'export')}/rows"
    export_partitioned(rows, path, gather=gather)
    return read_partitioned(spark, path, rows)


def geohash_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Restaurants left-joined to every reading of their geohash cell, written as Parquet by country and city, read back."""
    rows = geohash.geohash_enrichment(_restaurants(spark, tables), _weather(spark, tables))
    return _exported(spark, rows, gather=False)


def geohash_density(spark: SparkSession, tables: str) -> DataFrame:
    """Per geohash cell, the restaurant and reading rows and the enrichment rows they produce."""
    return geohash.geohash_density(_restaurants(spark, tables), _weather(spark, tables))


def geohash_precision_tradeoff(spark: SparkSession, tables: str) -> DataFrame:
    """Coverage and pair distances of geohash matching at lengths 3, 4 and 5."""
    return geohash.geohash_precision_tradeoff(_restaurants(spark, tables), _weather(spark, tables))


def geohash_neighbor_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Daily temperature per restaurant from its geohash cell and the eight around it."""
    return geohash.geohash_neighbor_enrichment(_restaurants(spark, tables), _weather(spark, tables))


def sql_registered_functions(spark: SparkSession, tables: str) -> DataFrame:
    """The session SQL functions applied to every receipt from a SQL query."""
    register_sql_functions(spark)
    name = f"receipts_{uuid.uuid4().hex}"
    _receipts(spark, tables).createOrReplaceTempView(name)
    return spark.sql(
        f"""
        SELECT receipt_id, id, roundCoordinate(lat) AS rounded_lat, roundCoordinate(lng) AS rounded_lng,
               calculateOrderSize({items_sql('total_cost')}) AS order_size,
               geohashUDF(lat, lng) AS geohash
        FROM {name}
        """
    )


def daily_restaurant_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Daily receipts, gross and net revenue per restaurant over the whole history."""
    return revenue.daily_restaurant_revenue(_receipts(spark, tables))


def franchise_monthly_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly receipts, active restaurants, revenue and average ticket per franchise."""
    return revenue.franchise_monthly_revenue(_receipts(spark, tables))


def franchise_geo_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """2022 receipts and revenue by franchise, country and city with subtotals."""
    return revenue.franchise_geo_rollup(_receipts(spark, tables))


def top_restaurants_per_city(spark: SparkSession, tables: str) -> DataFrame:
    """The ten restaurants with the highest 2022 net revenue in each city."""
    return revenue.top_restaurants_per_city(_receipts(spark, tables))


def restaurant_rolling_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Per restaurant and 2022 day, gross revenue and its trailing seven-day sum."""
    return revenue.restaurant_rolling_revenue(_receipts(spark, tables))


def restaurant_monthly_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Per restaurant, 2022 receipts per month as twelve columns."""
    return revenue.restaurant_monthly_pivot(_receipts(spark, tables))


def hourly_order_size_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts per hour of day and order size."""
    return revenue.hourly_order_size_mix(_receipts(spark, tables))


def weekday_order_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per franchise and weekday, receipts per active restaurant-day and the most common size."""
    return revenue.weekday_order_profile(_receipts(spark, tables))


def discount_usage_by_franchise(spark: SparkSession, tables: str) -> DataFrame:
    """How often and how deep each franchise discounts."""
    return revenue.discount_usage_by_franchise(_receipts(spark, tables))


def city_month_popular_size(spark: SparkSession, tables: str) -> DataFrame:
    """The most common order size per city and month of 2022."""
    return revenue.city_month_popular_size(_receipts(spark, tables))


def large_order_share_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly share of Large orders per country and its change."""
    return revenue.large_order_share_trend(_receipts(spark, tables))


def restaurant_activity_span(spark: SparkSession, tables: str) -> DataFrame:
    """Per restaurant, first and last receipt, active days and activity ratio."""
    return revenue.restaurant_activity_span(_receipts(spark, tables))


def restaurant_idle_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of three or more idle days between a restaurant's active days."""
    return revenue.restaurant_idle_gaps(_receipts(spark, tables))


def daily_revenue_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """2022 restaurant-days whose gross lies three deviations or more from the usual day."""
    return revenue.daily_revenue_anomalies(_receipts(spark, tables))


def city_daily_sales_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Per city and 2022 day, sales and the mean temperature receipts saw."""
    return demand.city_daily_sales_weather(_receipts(spark, tables), _weather(spark, tables))


def revenue_by_temperature_band(spark: SparkSession, tables: str) -> DataFrame:
    """2022 receipts and revenue per country and 5-degree band."""
    return demand.revenue_by_temperature_band(_receipts(spark, tables), _weather(spark, tables))


def order_size_mix_by_temperature_band(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each order size in each 5-degree band of 2022."""
    return demand.order_size_mix_by_temperature_band(_receipts(spark, tables), _weather(spark, tables))


def warm_day_uplift(spark: SparkSession, tables: str) -> DataFrame:
    """Per restaurant, mean receipts on warm days against other days of 2022."""
    return demand.warm_day_uplift(_receipts(spark, tables), _weather(spark, tables))


def temperature_demand_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Per restaurant, correlation of day temperature and daily receipts in 2022."""
    return demand.temperature_demand_correlation(_receipts(spark, tables), _weather(spark, tables))


def demand_temperature_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Per franchise, the least-squares line of daily receipts against temperature."""
    return demand.demand_temperature_regression(_receipts(spark, tables), _weather(spark, tables))


def unmatched_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """2022 receipts that find no reading of their cell on their day."""
    return demand.unmatched_receipts(_receipts(spark, tables), _weather(spark, tables))


def match_rate_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Per city, the share of 2022 receipts that find a reading."""
    return demand.match_rate_by_city(_receipts(spark, tables), _weather(spark, tables))


def asof_weather_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Each 2022 receipt with its cell's temperature on its day or up to three days before."""
    return demand.asof_weather_fill(_receipts(spark, tables), _weather(spark, tables))


def weather_cell_day_mean(spark: SparkSession, tables: str) -> DataFrame:
    """One deduplicated temperature per cell and day."""
    return weather.weather_cell_day_mean(_weather(spark, tables))


def weather_reading_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Cells and days with repeated or disagreeing readings."""
    return weather.weather_reading_conflicts(_weather(spark, tables))


def weather_coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Per cell, runs of 2022 days without a usable reading."""
    return weather.weather_coverage_gaps(_weather(spark, tables))


def monthly_climate_by_cell(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly temperature summary per cell."""
    return weather.monthly_climate_by_cell(_weather(spark, tables))


def heatwave_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of three or more warm days per cell."""
    return weather.heatwave_streaks(_weather(spark, tables))


def temperature_gap_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Interpolated temperatures for the 2022 days a cell misses."""
    return weather.temperature_gap_fill(_weather(spark, tables))


def weather_extremes_top_k(spark: SparkSession, tables: str) -> DataFrame:
    """The five hottest cell-days of 2022 per country."""
    return weather.weather_extremes_top_k(_weather(spark, tables))


def _split(spark: SparkSession, checked: DataFrame, reasons: str) -> DataFrame:
    """Write checked rows to a valid and a quarantine folder, and read both back."""
    folder = scratch_dir(spark, "checked")
    outputs = f"{folder}/valid", f"{folder}/quarantine"
    quality.split_valid(checked, *outputs, reasons)
    return quality.read_split(spark, *outputs, reasons)


def weather_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Every reading with the checks it fails; valid and quarantined readings are written to separate outputs."""
    checked = weather.weather_quarantine(_weather(spark, tables))
    return _split(spark, checked, "reasons").select(*checked.columns)


def receipt_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Every receipt with the checks it fails for the profile job; valid and quarantined rows are written apart."""
    checked = quality.validate_receipts(_receipts(spark, tables))
    return _split(spark, checked, "reasons").select("receipt_id", "id", "reasons", "valid")


def restaurant_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per restaurant id with conflict flags."""
    return quality.restaurant_dedup(_restaurants(spark, tables))


def receipt_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per receipt id with conflict flags."""
    return quality.receipt_dedup(_receipts(spark, tables))


def feed_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Every streamed profile row checked against the profile's rules; rows that fail are written to a side output."""
    checked = quality.validate_feed(read_table(spark, tables, "profile_feed"))
    return quality.feed_validation(_split(spark, checked, "failures"))


def restaurant_attribute_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Restaurant attributes on receipts that the restaurant table does not carry."""
    return quality.restaurant_attribute_drift(_receipts(spark, tables), _restaurants(spark, tables))


def approx_distinct_receipts_by_city_day(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct receipts per city and day."""
    return sampling.approx_distinct_receipts_by_city_day(_receipts(spark, tables))


def approx_cost_quantiles_by_franchise(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate cost percentiles per franchise."""
    return sampling.approx_cost_quantiles_by_franchise(_receipts(spark, tables))


def approx_heavy_restaurants(spark: SparkSession, tables: str) -> DataFrame:
    """Restaurants taking at least 1% of all receipts."""
    return sampling.approx_heavy_restaurants(_receipts(spark, tables))


def sampled_size_share_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Order-size mix per country from a 10% sample."""
    return sampling.sampled_size_share_by_country(_receipts(spark, tables))


def stratified_receipt_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Up to 50 random receipts per restaurant."""
    return sampling.stratified_receipt_sample(_receipts(spark, tables))


def nearest_weather_station(spark: SparkSession, tables: str) -> DataFrame:
    """For each restaurant location, the nearest station and its distance."""
    return spatial.nearest_weather_station(_restaurants(spark, tables), _weather(spark, tables))


def receipts_nearest_reading(spark: SparkSession, tables: str) -> DataFrame:
    """Each 2022 receipt with the nearest same-day station within 25 km."""
    return spatial.receipts_nearest_reading(_receipts(spark, tables), _weather(spark, tables))


def nearby_restaurant_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of restaurants within 0.5 km of each other."""
    return spatial.nearby_restaurant_pairs(_restaurants(spark, tables))


def restaurant_site_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Sites of restaurants chained within 0.2 km."""
    return spatial.restaurant_site_clusters(_restaurants(spark, tables))


def restaurant_location_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Restaurant locations in eight regional k-means clusters."""
    return spatial.restaurant_location_clusters(_restaurants(spark, tables))


def daily_receipt_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast receipts of every restaurant for each of the 14 days after the last receipt."""
    return forecast.daily_receipt_forecast(_receipts(spark, tables), _weather(spark, tables))


def order_profile_parquet_export(spark: SparkSession, tables: str) -> DataFrame:
    """The 2022 order profile written as Parquet partitioned by country and city, read back."""
    return _exported(spark, batch_order_profile(spark, tables))


def order_profile_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """The restaurant-days touched by recent arrivals, recomputed and put into a stored order profile."""
    log = read_table(spark, tables, "receipt_arrivals", ["id", "date_time", "received_at"])
    table = f"{scratch_dir(spark, 'profile')}/months"
    return arrivals.refresh_order_profile(table, _receipts(spark, tables), _weather(spark, tables), log)


def revenue_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per restaurant and day as first reported and after corrections."""
    return arrivals.revenue_restatement(read_table(spark, tables, "receipt_arrivals"))


def profile_feed_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Streamed profile rows against the profile recomputed from receipts and weather, per restaurant and day."""
    feed = read_table(spark, tables, "profile_feed")
    return profile.reconcile_profiles(feed, _receipts(spark, tables), _weather(spark, tables))


def restaurant_coordinate_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Every restaurant row with missing and swapped coordinates repaired from its city."""
    return places.repair_coordinates(_restaurants(spark, tables))


def city_spelling_map(spark: SparkSession, tables: str) -> DataFrame:
    """Every spelling of every city with its standard spelling."""
    return places.city_spellings(_restaurants(spark, tables), _receipts(spark, tables))


def weather_station_registry(spark: SparkSession, tables: str) -> DataFrame:
    """Every weather station location with its first and last day, cell and geohash."""
    return places.station_registry(_weather(spark, tables))


def weather_neighbour_check(spark: SparkSession, tables: str) -> DataFrame:
    """Every station's daily temperature beside the median of the stations within 25 km."""
    return places.neighbour_check(_weather(spark, tables))


def restaurant_day_report(spark: SparkSession, tables: str) -> DataFrame:
    """The nightly restaurant-day report as written; receipts set aside go to a folder beside it."""
    base = scratch_dir(spark, "restaurant-days")
    demand.write_restaurant_days(_receipts(spark, tables), _weather(spark, tables), f"{base}/report", f"{base}/set-aside")
    return spark.read.parquet(f"{base}/report")


def weather_adjusted_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly receipts per restaurant against those its usual level, weekdays and weather let expect."""
    return demand.weather_adjusted_performance(_receipts(spark, tables), _weather(spark, tables))


def promotion_control_restaurants(spark: SparkSession, tables: str) -> DataFrame:
    """For each restaurant, the five of its city whose daily receipts move most like its own."""
    return trends.promotion_control_restaurants(_receipts(spark, tables))


def demand_level_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """Per restaurant, the day of 2022 on which its usual number of receipts changed most."""
    return trends.demand_level_shifts(_receipts(spark, tables))


def shareable_demand_map(spark: SparkSession, tables: str) -> DataFrame:
    """2022 receipts and revenue per geohash cell, merged until each covers five restaurants."""
    return geohash.shareable_demand_map(_receipts(spark, tables))
