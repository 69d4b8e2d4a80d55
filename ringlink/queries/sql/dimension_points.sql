FROM (VALUES ('device', 40), ('phone', 30), ('ip', 20), ('street', 15), ('name', 5),
             ('device_name', 20), ('device_phone', 20), ('device_street', 20),
             ('ip_name', 15), ('ip_phone', 15), ('ip_street', 15)) AS weights(dimension, points)
