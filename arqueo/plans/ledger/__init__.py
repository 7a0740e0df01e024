"""The ledger: settles account requests in order, exactly once and without overdrafts."""
