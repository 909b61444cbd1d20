-- Each applied payment with its loan's totals so far.
SELECT id_pago, numero_prestamo, numero_cuota, row_number() OVER so_far AS payment_no,
    (sum(monto_total_pago) OVER so_far)::DOUBLE AS total_pagos_realizados,
    (sum(monto_interes) OVER so_far)::DOUBLE AS total_intereses_pagados,
    (sum(monto_capital) OVER so_far)::DOUBLE AS total_capital_pagado
FROM (SELECT DISTINCT * FROM payment_feed WHERE estado_pago = 'APLICADO')
WINDOW so_far AS (PARTITION BY numero_prestamo ORDER BY numero_cuota, id_fecha_pago, id_pago)
