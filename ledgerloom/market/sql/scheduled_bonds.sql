SELECT DISTINCT bond FROM bond_payments WHERE bond IN (SELECT ticker FROM trades)
