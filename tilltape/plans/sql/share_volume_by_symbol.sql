SELECT symbol, industry, shares AS volume FROM {{reduce_trades_by_symbol}}
