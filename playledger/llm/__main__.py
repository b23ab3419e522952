from playledger.llm.cli import main

main()
