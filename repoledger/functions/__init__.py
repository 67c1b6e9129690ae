"""Column expressions for JSON, timestamps, text, forms and signatures. All run inside the JVM."""
