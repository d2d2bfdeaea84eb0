SELECT shop_code, order_id, line_no,
    min(dss_load_datetime) FILTER (line_status = 'placed') AS placed_at,
    min(dss_load_datetime) FILTER (line_status = 'paid') AS paid_at,
    min(dss_load_datetime) FILTER (line_status = 'shipped') AS shipped_at,
    min(dss_load_datetime) FILTER (line_status = 'returned') AS returned_at,
    min(dss_load_datetime) FILTER (line_status = 'cancelled') AS cancelled_at,
    last(line_status ORDER BY dss_load_datetime, dss_sequence_no) AS current_status,
    floor((epoch_us(shipped_at) - epoch_us(placed_at)) / 1000000)::BIGINT AS seconds_to_ship
FROM order_line
GROUP BY shop_code, order_id, line_no
