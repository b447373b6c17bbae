"""Column expressions: dates, clock times, money, codes and geodesy."""
