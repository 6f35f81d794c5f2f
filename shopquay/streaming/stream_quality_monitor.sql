-- The trip suite per vendor and pickup hour. NaN sorts above every number.
SELECT vendor_id, to_timestamp(floor(epoch_us(pickup_datetime) / 3600e6) * 3600) AS pickup_hour,
       count(*) AS row_count,
       count(*) FILTER (pickup_datetime IS NULL) AS null_pickups,
       count(*) FILTER (passenger_count IS NULL) AS null_passengers,
       count(*) FILTER (congestion_surcharge NOT BETWEEN 0 AND 1000) AS bad_surcharges,
       null_pickups + null_passengers + bad_surcharges = 0 AS passed
FROM trips
GROUP BY vendor_id, pickup_hour
