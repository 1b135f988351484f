SELECT seq, symbol, shares, industry FROM trades
