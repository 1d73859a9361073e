"""Column expressions for money, accounting periods and raw text. All run natively in the JVM."""
