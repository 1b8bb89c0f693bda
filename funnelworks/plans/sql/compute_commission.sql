SELECT id, date, status, basesphere, total, comission FROM load_crm_orders
