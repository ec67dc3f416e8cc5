"""DataFrame -> DataFrame building blocks: case lifecycle, balances, fleet rates,
episodes, feed quality, inventory, rates, reconciliation, sketches, identity, risk and
forecast. Operators read no files and consult no clock; the report day is an argument."""
