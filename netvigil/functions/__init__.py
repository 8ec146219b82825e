"""Column expressions: pure, JVM-side building blocks reused by the operators."""
