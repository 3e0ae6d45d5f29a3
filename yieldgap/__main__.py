from yieldgap.cli import main

main()
