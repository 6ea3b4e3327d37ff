from itinera.cli import main

main()
