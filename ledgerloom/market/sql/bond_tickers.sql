SELECT DISTINCT ticker AS bond FROM trades WHERE starts_with(ticker, 'RU000A')
