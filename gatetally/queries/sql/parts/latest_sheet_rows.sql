SELECT booth AS ca, remote AS unit, station_name, line_name, division, latitude, longitude
FROM station_map
QUALIFY row_no = max(row_no) OVER (PARTITION BY booth, remote)
