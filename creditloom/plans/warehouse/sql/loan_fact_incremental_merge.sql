-- The last processed row of each loan and cut.
SELECT numero_prestamo, id_fecha, id_prestamo, id_cliente, estado_prestamo, saldo_pendiente::DOUBLE AS saldo_pendiente,
    perdida_esperada::DOUBLE AS perdida_esperada, provision_constituida::DOUBLE AS provision_constituida, fecha_proceso
FROM fact_prestamos
QUALIFY row_number() OVER (PARTITION BY numero_prestamo, id_fecha ORDER BY fecha_proceso DESC, id_prestamo DESC) = 1
