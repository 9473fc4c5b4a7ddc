from docketbell.cli import main

main()
