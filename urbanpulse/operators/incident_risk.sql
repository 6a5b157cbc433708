-- Accident and emergency probabilities per traffic row.
SELECT traffic_id,
       0.003::DOUBLE
         + CASE congestion_level WHEN 'High' THEN 0.01 WHEN 'Severe' THEN 0.02 ELSE 0.0 END::DOUBLE
         + CASE WHEN weather IN ('Rain', 'Storm', 'Fog') THEN 0.01 ELSE 0.0 END::DOUBLE AS accident_probability,
       0.0015::DOUBLE
         + CASE congestion_level WHEN 'Moderate' THEN 0.002 WHEN 'High' THEN 0.006
                                 WHEN 'Severe' THEN 0.01 ELSE 0.0 END::DOUBLE
         + CASE WHEN weather IN ('Rain', 'Storm', 'Fog') THEN 0.004 ELSE 0.0 END::DOUBLE
         + CASE WHEN accidents = 1 THEN 0.1 ELSE 0.0 END::DOUBLE AS emergency_probability
FROM traffic_feed
